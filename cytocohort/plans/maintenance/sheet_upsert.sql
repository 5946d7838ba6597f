WITH incoming AS ($loaded_rows)
SELECT sample AS sample_id,
       if(sample IN (SELECT sample_id FROM samples), 'replaced', 'inserted') AS action,
       project AS project_code, subject AS subject_code,
       if(known.patient_id IS NULL, incoming.age, known.age) AS age,
       if(known.patient_id IS NULL, incoming.sex, known.sex) AS sex,
       condition, treatment, response, sample_type, time_from_treatment_start,
       b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count
FROM incoming
LEFT JOIN (FROM patients JOIN projects USING (project_id)) known
    ON known.project_code = project AND known.subject_code = subject
UNION ALL
SELECT sample_id, 'untouched', project_code, subject_code, age, sex, condition, treatment, response,
       sample_type, time_from_treatment_start,
       (SELECT sum(count) FROM cell_counts WHERE cell_counts.sample_id = samples.sample_id)::BIGINT
FROM samples LEFT JOIN patients USING (patient_id) LEFT JOIN projects USING (project_id)
WHERE sample_id NOT IN (SELECT sample FROM incoming)
