WITH observations AS (
    SELECT population AS test, arm = 'yes' AS is_yes, percentage AS value FROM ($response_shares)
)
FROM ($arm_comparison)
