SELECT sample AS sample_id, patient_id, condition, treatment, response, sample_type,
       time_from_treatment_start
FROM ($loaded_rows)
