WITH added(population, position) AS (
    VALUES ('t_reg', 6), ('dendritic', 7), ('granulocyte', 8)
), widened AS (
    SELECT sample_id, population, count FROM cell_counts
    UNION ALL
    SELECT sample_id, population, arg_max(count, (measured_at, reading_id))
    FROM count_feed SEMI JOIN added USING (population)
    WHERE count IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY ALL
), observations AS (
    SELECT population AS test, lower(response) = 'yes' AS is_yes,
           count::DOUBLE / nullif(sum(count) OVER (PARTITION BY sample_id), 0) * 100 AS value
    FROM widened JOIN ($described_samples) USING (sample_id)
    WHERE in_response
    QUALIFY value IS NOT NULL
), centres AS (
    SELECT test, avg(value) FILTER (is_yes) AS responders_mean_pct,
           avg(value) FILTER (NOT is_yes) AS non_responders_mean_pct,
           median(value) FILTER (is_yes) AS responders_median_pct,
           median(value) FILTER (NOT is_yes) AS non_responders_median_pct
    FROM observations
    GROUP BY test
)
SELECT population, position, centres.* EXCLUDE (test), mannwhitney_u, p_value,
       coalesce(n_responders, 0)::BIGINT AS n_responders,
       coalesce(n_non_responders, 0)::BIGINT AS n_non_responders,
       p_adjusted_bh, coalesce(p_adjusted_bh < 0.1, false) AS significant
FROM (FROM ($populations) UNION ALL FROM added)
LEFT JOIN ($mann_whitney_tests) tests ON tests.test = population
LEFT JOIN centres ON centres.test = population
