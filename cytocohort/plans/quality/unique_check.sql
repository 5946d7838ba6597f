SELECT 'sample_sheet' AS table_name,
       if(coalesce(sample, '') IN ($missing_markers), 'nan', sample) AS sample_id,
       'all' AS population, count(*) AS n_rows,
       count(DISTINCT [project, subject, condition, age, sex, treatment, response, sample,
                       sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell,
                       nk_cell, monocyte]) AS n_versions
FROM sample_sheet
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'count_feed', sample_id, population, count(*), count(DISTINCT [count])
FROM count_feed
WHERE sample_id IS NOT NULL AND population IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
