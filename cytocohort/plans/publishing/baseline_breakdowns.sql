-- The report's breakdowns of `baseline_rows`.
SELECT upper(sample_type) AS section, 'samples_by_project' AS metric, project AS label,
       count(DISTINCT sample) AS n
FROM baseline_rows GROUP BY ALL
UNION ALL
SELECT upper(sample_type), 'subjects_by_response', response, count(DISTINCT subject)
FROM baseline_rows GROUP BY ALL
UNION ALL
SELECT upper(sample_type), 'subjects_by_sex', sex, count(DISTINCT subject)
FROM baseline_rows WHERE sex IS NOT NULL GROUP BY ALL
