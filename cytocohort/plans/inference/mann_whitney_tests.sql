-- The corrected Mann-Whitney test for each test of `observations` (test, is_yes, value).
WITH RECURSIVE sums AS (
    SELECT *, least(n_yes, n_no) AS small, greatest(n_yes, n_no) AS large,
           if(variance > 0, greatest(abs(u - n_yes * n_no / 2) - 0.5, 0) / sqrt(variance), 0) AS z
    FROM ($rank_sums)
), orderings AS (
    -- Step i multiplies the generating function of U by (1 - q^(large + i)) / (1 - q^i).
    SELECT test, small, large, 0 AS i, 1::DOUBLE AS total,
           [(k = 0)::HUGEINT FOR k IN range(least(u, n_yes * n_no - u)::BIGINT + 1)] AS ways
    FROM sums
    WHERE small BETWEEN 1 AND 8 AND ties = 0
    UNION ALL
    SELECT test, small, large, i + 1, total * (large + i + 1) / (i + 1),
           [list_sum([ways[j] - if(j > large + i + 1, ways[j - large - i - 1], 0)
                      FOR j IN range(k, 0, -i - 1)]) FOR k IN range(1, len(ways) + 1)]
    FROM orderings
    WHERE i < small
), exact AS (
    SELECT test, least(1, 2 * list_sum(ways) / total) AS exact_p FROM orderings WHERE i = small
), tested AS (
    SELECT *, if(u IS NULL, NULL, coalesce(exact_p, $normal_p_value)) AS p_value
    FROM sums LEFT JOIN exact USING (test)
), bounded AS (
    SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value) AS bound
    FROM tested
)
SELECT test, n_yes AS n_responders, n_no AS n_non_responders, u AS mannwhitney_u, p_value,
       min(bound) OVER (ORDER BY p_value DESC NULLS FIRST) AS p_adjusted_bh,
       coalesce(p_adjusted_bh < 0.05, false) AS significant_0_05
FROM bounded
