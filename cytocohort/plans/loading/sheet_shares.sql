-- The shares of the kept sheet rows that belong to the responder comparison.
SELECT population, response,
       count::DOUBLE / nullif(sum(count) OVER (PARTITION BY sample), 0) * 100 AS share
FROM ($kept_rows)
UNPIVOT (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
WHERE lower(condition) = 'melanoma' AND lower(treatment) = 'miraclib'
  AND upper(sample_type) = 'PBMC' AND lower(response) IN ('yes', 'no')
QUALIFY share IS NOT NULL
