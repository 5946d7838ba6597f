WITH observations AS (
    SELECT struct_pack(project, time_from_treatment_start, population) AS test,
           arm = 'yes' AS is_yes, percentage AS value
    FROM ($response_shares)
)
SELECT unnest(test), * EXCLUDE (test)
FROM ($mann_whitney_tests)
