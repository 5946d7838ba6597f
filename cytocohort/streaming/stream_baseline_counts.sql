WITH baseline_rows AS (
    FROM ($typed_load)
    WHERE loadable AND time_from_treatment_start = 0 AND lower(condition) = 'melanoma'
      AND lower(treatment) = 'miraclib' AND upper(sample_type) IN ('PBMC', 'WB')
)
FROM ($baseline_breakdowns)
