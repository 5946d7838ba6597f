WITH both_sides AS (
    SELECT 'left_only' AS found_on, * FROM ($source_rows)
    UNION ALL
    SELECT 'right_only', * FROM ($rebuilt_rows)
)
SELECT min(found_on) AS side, * EXCLUDE (found_on), count(*) AS n_rows
FROM both_sides
GROUP BY ALL
HAVING count(DISTINCT found_on) = 1
