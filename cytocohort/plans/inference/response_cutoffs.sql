WITH observations AS (
    SELECT population AS test, arm = 'yes' AS is_yes, percentage AS value
    FROM ($response_shares)
    WHERE time_from_treatment_start = 0
), markers AS (
    SELECT test, n_yes, n_no, u / (n_yes * n_no) AS auc FROM ($rank_sums)
), rules AS (
    SELECT test, if(auc >= 0.5, 'high', 'low') AS direction, cutoff_pct,
           count(*) FILTER (is_yes AND if(auc >= 0.5, value >= cutoff_pct, value <= cutoff_pct))
               AS hits,
           count(*) FILTER (NOT is_yes AND if(auc >= 0.5, value < cutoff_pct, value > cutoff_pct))
               AS rejections
    FROM markers
    JOIN (SELECT DISTINCT test, value AS cutoff_pct FROM observations) USING (test)
    JOIN observations USING (test)
    WHERE auc IS NOT NULL
    GROUP BY test, n_yes, n_no, auc, cutoff_pct
    QUALIFY row_number() OVER (
        PARTITION BY test ORDER BY hits * n_no + rejections * n_yes DESC, cutoff_pct) = 1
)
SELECT population, coalesce(n_yes, 0) AS n_responders, coalesce(n_no, 0) AS n_non_responders, auc,
       direction, cutoff_pct, hits / n_yes AS sensitivity, rejections / n_no AS specificity
FROM ($populations) LEFT JOIN markers ON test = population LEFT JOIN rules USING (test)
