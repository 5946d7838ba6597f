WITH expected(table_name, column_name) AS (
    SELECT 'sample_sheet', unnest(['project', 'time_from_treatment_start', 'b_cell', 'cd8_t_cell',
                                   'cd4_t_cell', 'nk_cell', 'monocyte'])
    UNION ALL
    SELECT 'count_feed', unnest(['sample_id', 'population', 'count'])
), fields AS (
    SELECT column_name, line_no AS id, coalesce(value, '') IN ($missing_markers) AS missing
    FROM sample_sheet UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        project, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
    UNION ALL
    SELECT column_name, reading_id, value IS NULL
    FROM (SELECT reading_id, sample_id, population, count::VARCHAR AS count FROM count_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (sample_id, population, count))
)
SELECT table_name, column_name, count(id) AS n_rows, count(*) FILTER (missing) AS n_missing,
       min(id) FILTER (missing) AS first_id
FROM expected LEFT JOIN fields USING (column_name)
GROUP BY ALL
