-- The full comparison of the arms in `observations`, whose test is the population.
WITH centres AS (
    SELECT test AS population,
           avg(value) FILTER (is_yes) AS responders_mean_pct,
           avg(value) FILTER (NOT is_yes) AS non_responders_mean_pct,
           median(value) FILTER (is_yes) AS responders_median_pct,
           median(value) FILTER (NOT is_yes) AS non_responders_median_pct
    FROM observations
    GROUP BY test
)
SELECT population, centres.* EXCLUDE (population), mannwhitney_u, p_value, n_responders,
       n_non_responders, p_adjusted_bh, significant_0_05
FROM ($tests_per_population) LEFT JOIN centres USING (population)
