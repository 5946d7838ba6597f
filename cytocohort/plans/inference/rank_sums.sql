-- For each test of `observations` (test, is_yes, value): the arms' sizes, U, and its variance.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY test, value) AS copies,
           rank() OVER (PARTITION BY test ORDER BY value) + (copies - 1) / 2 AS midrank
    FROM observations
)
SELECT test, count(*) FILTER (is_yes) AS n_yes, count(*) FILTER (NOT is_yes) AS n_no,
       if(n_no > 0, sum(midrank) FILTER (is_yes) - n_yes * (n_yes + 1) / 2, NULL) AS u,
       sum(copies * copies - 1) AS ties,
       n_yes * n_no / 12 * (count(*) + 1 - ties / nullif(count(*) * (count(*) - 1), 0)) AS variance
FROM ranked
GROUP BY test
