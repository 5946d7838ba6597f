WITH visits AS (
    SELECT patient_id, arm, time_from_treatment_start AS day, population,
           sum(count)::DOUBLE / nullif(sum(sum(count)) OVER (PARTITION BY patient_id, arm, day), 0)
               * 100 AS share
    FROM ($described_counts)
    WHERE in_response
    GROUP BY patient_id, arm, day, population
    QUALIFY share IS NOT NULL
), pairs AS (
    SELECT population, arm, later.day, later.share - baseline.share AS change
    FROM visits later JOIN visits baseline USING (patient_id, arm, population)
    WHERE later.day > 0 AND baseline.day = 0
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY population, arm, day, abs(change)) AS copies,
           rank() OVER (PARTITION BY population, arm, day, change = 0 ORDER BY abs(change))
               + (copies - 1) / 2 AS midrank
    FROM pairs
), sums AS (
    SELECT population, arm, day, count(*) AS n_pairs, count(*) FILTER (change <> 0) AS n,
           coalesce(sum(midrank) FILTER (change > 0), 0) AS w_plus,
           (w_plus - n * (n + 1) / 4) / sqrt(n * (n + 1) * (2 * n + 1) / 24
               - sum(copies * copies - 1) FILTER (change <> 0) / 48) AS z
    FROM ranked
    GROUP BY population, arm, day
)
SELECT population, arm AS response, day AS time_from_treatment_start, n_pairs, n AS n_nonzero,
       w_plus, $normal_p_value AS p_value
FROM sums
