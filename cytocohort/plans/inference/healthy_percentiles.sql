WITH counts AS (
    SELECT *, upper(sample_type) AS kind FROM ($described_counts)
), donors AS (
    SELECT kind, population,
           sum(count)::DOUBLE / nullif(sum(sum(count)) OVER (PARTITION BY patient_id, kind), 0)
               * 100 AS value
    FROM counts
    WHERE lower(condition) = 'healthy'
    GROUP BY patient_id, kind, population
)
SELECT sample, population, percentage, count(value) AS n_reference,
       100 * (count(*) FILTER (value < percentage) + count(*) FILTER (value = percentage) / 2)
           / nullif(count(value), 0) AS percentile
FROM counts LEFT JOIN donors USING (kind, population)
WHERE lower(condition) <> 'healthy' AND percentage IS NOT NULL
GROUP BY sample, population, percentage
