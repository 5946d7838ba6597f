WITH observations AS (
    SELECT struct_pack(population, project_id) AS test, arm = 'yes' AS is_yes, percentage AS value
    FROM ($response_shares)
), strata AS (
    SELECT *, n_yes + n_no AS n FROM ($rank_sums) WHERE u IS NOT NULL
), combined AS (
    SELECT population, count(n) AS n_projects, coalesce(sum(n), 0)::BIGINT AS n_samples,
           sum((u - n_yes * n_no / 2) / (n + 1))
               / nullif(sqrt(sum(variance / (n + 1) ** 2)), 0) AS z
    FROM ($populations) LEFT JOIN strata ON test.population = population
    GROUP BY population
)
SELECT *, $normal_p_value AS p_value
FROM combined
