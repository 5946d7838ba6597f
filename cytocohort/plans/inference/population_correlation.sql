WITH shares AS ($response_shares), pairs AS (
    SELECT a.arm AS response, a.population AS population_a, b.population AS population_b,
           a.percentage AS x, b.percentage AS y
    FROM shares a JOIN shares b ON a.sample = b.sample AND a.population < b.population
), ranked AS (
    SELECT response, population_a, population_b,
           (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS rank_x,
           (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS rank_y
    FROM pairs
    WINDOW pair AS (PARTITION BY response, population_a, population_b)
), expected AS (
    SELECT unnest(['yes', 'no']) AS response, a.population AS population_a,
           b.population AS population_b
    FROM ($populations) a JOIN ($populations) b ON a.population < b.population
)
SELECT response, population_a, population_b, count(rank_x) AS n,
       nullif(corr(rank_x, rank_y), 'NaN') AS spearman
FROM expected LEFT JOIN ranked USING (response, population_a, population_b)
GROUP BY ALL
