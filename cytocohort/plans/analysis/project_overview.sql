SELECT project_id, project_code, count(DISTINCT patient_id) AS n_patients,
       (SELECT avg(age) FROM patients own WHERE own.project_id = projects.project_id) AS mean_age,
       count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT sample_id) FILTER (time_from_treatment_start = 0) AS n_baseline_samples,
       count(DISTINCT patient_id) FILTER (lower(response) = 'yes') AS n_responders,
       coalesce(sum(count), 0)::BIGINT AS total_cells
FROM projects
LEFT JOIN patients USING (project_id)
LEFT JOIN samples USING (patient_id)
LEFT JOIN cell_counts USING (sample_id)
GROUP BY project_id, project_code
