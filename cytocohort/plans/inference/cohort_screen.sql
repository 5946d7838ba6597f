WITH observations AS (
    SELECT {'condition': lower(condition), 'treatment': lower(treatment),
            'sample_type': upper(sample_type), 'population': population} AS test,
           arm = 'yes' AS is_yes, percentage AS value
    FROM ($described_counts)
    WHERE arm IN ('yes', 'no') AND percentage IS NOT NULL
)
SELECT unnest(test), * EXCLUDE (test)
FROM ($mann_whitney_tests)
