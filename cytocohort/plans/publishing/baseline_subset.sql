SELECT lower(sample_type) AS subset, project, subject, sex, age, sample, response, treatment,
       sample_type, time_from_treatment_start, coalesce(COLUMNS('_cell|monocyte'), 0)
FROM ($reconstruct_wide)
WHERE sample IN (SELECT sample FROM ($described_samples) WHERE in_baseline)
