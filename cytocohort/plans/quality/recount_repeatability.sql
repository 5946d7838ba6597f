WITH repeated AS (
    SELECT population, count(*) AS n, var_samp(ln(count)) AS log_variance
    FROM (SELECT DISTINCT * FROM count_feed)
    WHERE sample_id IS NOT NULL AND measured_at IS NOT NULL AND count > 0
    GROUP BY population, sample_id
    HAVING count(*) > 1
)
SELECT population, count(n) AS n_samples, coalesce(sum(n), 0)::BIGINT AS n_readings,
       100 * sqrt(exp(avg(log_variance)) - 1) AS cv_pct
FROM ($populations) LEFT JOIN repeated USING (population)
GROUP BY population
