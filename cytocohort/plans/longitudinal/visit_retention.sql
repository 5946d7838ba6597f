WITH enrolled AS (
    SELECT project, list(DISTINCT time_from_treatment_start) AS days
    FROM ($described_samples)
    GROUP BY project, patient_id
    HAVING list_contains(days, 0)
)
SELECT project, day AS time_from_treatment_start, count(*) AS n_enrolled,
       count(*) FILTER (list_contains(days, day)) AS n_seen,
       count(*) FILTER (list_max(days) >= day) AS n_followed,
       n_followed / n_enrolled * 100 AS retention_pct
FROM (SELECT DISTINCT project, unnest(days) AS day FROM enrolled) JOIN enrolled USING (project)
WHERE day >= 0
GROUP BY project, day
