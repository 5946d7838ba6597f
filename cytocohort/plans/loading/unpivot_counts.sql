WITH raw AS (
    SELECT line_no, population, raw_count
    FROM sample_sheet UNPIVOT INCLUDE NULLS
        (raw_count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
), typed AS (
    FROM ($typed_load) UNPIVOT INCLUDE NULLS
        (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
)
SELECT line_no, sample AS sample_id, population, raw_count, count
FROM raw JOIN typed USING (line_no, population)
