SELECT DISTINCT patient_id, project_id, project AS project_code, subject AS subject_code, age, sex
FROM ($loaded_rows)
