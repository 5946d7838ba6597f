WITH cohort AS (
    FROM ($described_counts)
    WHERE in_response
    QUALIFY count(DISTINCT arm) OVER (PARTITION BY patient_id) = 1
), observations AS (
    SELECT population AS test, arm = 'yes' AS is_yes,
           sum(count)::DOUBLE / nullif(sum(sum(count)) OVER (PARTITION BY patient_id), 0)
               * 100 AS value
    FROM cohort
    GROUP BY patient_id, arm, population
    QUALIFY value IS NOT NULL
)
FROM ($tests_per_population)
