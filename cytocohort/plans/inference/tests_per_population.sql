-- The tests of `observations` whose test is the population, padded to all five.
SELECT population, coalesce(n_responders, 0) AS n_responders,
       coalesce(n_non_responders, 0) AS n_non_responders, mannwhitney_u, p_value, p_adjusted_bh,
       coalesce(significant_0_05, false) AS significant_0_05
FROM ($populations) LEFT JOIN ($mann_whitney_tests) ON test = population
