WITH orphans(table_name, parent_table, missing_key) AS (
    SELECT 'patients', 'projects', project_id::VARCHAR
    FROM patients ANTI JOIN projects USING (project_id)
    UNION ALL
    SELECT 'samples', 'patients', patient_id::VARCHAR
    FROM samples ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'cell_counts', 'samples', sample_id FROM cell_counts ANTI JOIN samples USING (sample_id)
    UNION ALL
    SELECT 'count_feed', 'samples', sample_id FROM count_feed ANTI JOIN samples USING (sample_id)
)
SELECT *, count(*) AS n_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
