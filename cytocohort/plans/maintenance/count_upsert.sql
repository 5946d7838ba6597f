WITH winners AS (FROM ($winning_readings) SEMI JOIN samples USING (sample_id))
SELECT sample_id, population, coalesce(winners.count, cell_counts.count) AS count,
       CASE WHEN cell_counts.count IS NULL THEN 'inserted'
            WHEN winners.count <> cell_counts.count THEN 'updated' ELSE 'unchanged' END AS action,
       reading_id
FROM cell_counts FULL JOIN winners USING (sample_id, population)
