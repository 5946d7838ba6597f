WITH counted AS (
    SELECT sample, project, total_count, list(count ORDER BY population) AS counts,
           len(counts) = 5 AND total_count >= 1000 AS is_full
    FROM ($described_counts)
    GROUP BY sample, project, total_count
)
SELECT sample, project, total_count,
       if(is_full, count(*) OVER (PARTITION BY counts), 1) AS n_identical,
       concat_ws(',', if(n_identical > 1, 'copied', NULL),
                      if(total_count < 1000, 'few_cells', NULL),
                      if(len(counts) < 5, 'incomplete', NULL),
                      if(list_min(counts) < 0, 'negative', NULL),
                      if(is_full AND [c FOR c IN counts IF c % 100 <> 0] = [], 'rounded', NULL)
       ) AS issues
FROM counted
QUALIFY issues <> ''
UNION ALL
SELECT sample, project, NULL, 1, 'incomplete'
FROM ($described_samples) ANTI JOIN cell_counts USING (sample_id)
