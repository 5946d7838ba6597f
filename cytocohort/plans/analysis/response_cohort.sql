SELECT sample, total_count, population, count, percentage, project, subject, age, lower(sex) AS sex,
       lower(condition) AS condition, lower(treatment) AS treatment, arm AS response,
       upper(sample_type) AS sample_type, time_from_treatment_start
FROM ($described_counts)
WHERE in_response
