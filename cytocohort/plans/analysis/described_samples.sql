-- The samples that have a patient and a project, and the standard cohorts that each belongs to.
SELECT *, project_code AS project, subject_code AS subject, sample_id AS sample,
       lower(condition) = 'melanoma' AND lower(treatment) = 'miraclib'
           AND upper(sample_type) = 'PBMC' AND lower(response) IN ('yes', 'no') AS in_response,
       lower(condition) = 'melanoma' AND lower(treatment) = 'miraclib'
           AND upper(sample_type) IN ('PBMC', 'WB') AND time_from_treatment_start = 0
           AS in_baseline,
       lower(condition) = 'melanoma' AND upper(sample_type) = 'PBMC' AND lower(response) = 'yes'
           AND time_from_treatment_start = 0 AND lower(sex) IN ('m', 'male') AS in_headline
FROM samples JOIN patients USING (patient_id) JOIN projects USING (project_id)
