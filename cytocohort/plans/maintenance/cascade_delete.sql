WITH gone_projects AS (
    SELECT project_id FROM projects SEMI JOIN withdrawals USING (project_id)
), gone_patients AS (
    SELECT patient_id FROM patients
    WHERE patient_id IN (SELECT patient_id FROM withdrawals) OR project_id IN (FROM gone_projects)
), gone_samples AS (
    SELECT sample_id FROM samples
    WHERE sample_id IN (SELECT sample_id FROM withdrawals) OR patient_id IN (FROM gone_patients)
)
SELECT 'projects' AS table_name, project_id::VARCHAR AS row_key, true AS direct FROM gone_projects
UNION ALL
SELECT 'patients', patient_id::VARCHAR, (patient_id IN (SELECT patient_id FROM withdrawals)) IS TRUE
FROM gone_patients
UNION ALL
SELECT 'samples', sample_id, (sample_id IN (SELECT sample_id FROM withdrawals)) IS TRUE
FROM gone_samples
UNION ALL
SELECT 'cell_counts', cell_count_id::VARCHAR, false
FROM cell_counts SEMI JOIN gone_samples USING (sample_id)
