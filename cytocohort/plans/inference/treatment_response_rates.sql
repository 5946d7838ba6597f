WITH outcomes AS (
    SELECT project_id, lower(condition) AS condition, lower(treatment) AS treatment,
           lower(response) = 'yes' AS responds
    FROM ($described_samples)
    WHERE lower(response) IN ('yes', 'no')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY time_from_treatment_start DESC, sample_id DESC) = 1
), arms AS (
    SELECT condition, treatment, project_id, count_if(responds)::DOUBLE AS yes,
           count_if(NOT responds)::DOUBLE AS no
    FROM outcomes
    GROUP BY ALL
), strata AS (
    SELECT arms.condition, arms.treatment, arms.yes AS a, arms.no AS b, placebo.yes AS c,
           placebo.no AS d, a + b + c + d AS n
    FROM arms
    LEFT JOIN arms placebo
        ON placebo.condition = arms.condition AND placebo.project_id = arms.project_id
        AND placebo.treatment = 'placebo' AND arms.treatment <> 'placebo'
), pooled AS (
    SELECT condition, treatment, sum(a + b)::BIGINT AS n_patients, sum(a)::BIGINT AS n_responders,
           sum(a) / sum(a + b) * 100 AS response_pct, count(n) AS n_projects,
           sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
           sum((a * d - b * c) / n) / sqrt(
               nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0)) AS z
    FROM strata
    GROUP BY ALL
)
SELECT * EXCLUDE (z), $normal_p_value AS p_value
FROM pooled
