SELECT project, subject, age, sex, sample, condition, treatment, response, sample_type,
       time_from_treatment_start, population, count
FROM ($described_counts)
