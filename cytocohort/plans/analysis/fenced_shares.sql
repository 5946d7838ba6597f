SELECT *, quantile_cont(percentage, 0.25) OVER box AS q1,
       quantile_cont(percentage, 0.75) OVER box AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM ($response_shares)
WINDOW box AS (PARTITION BY population, arm)
