SELECT sample, total_count, population, count, percentage, project, subject, age, sex, condition,
       treatment, response, sample_type, time_from_treatment_start
FROM ($described_counts)
