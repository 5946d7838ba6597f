WITH visits AS ($visit_shares), baselines AS (
    SELECT patient_id, sample_type, population, share AS baseline_pct
    FROM visits
    WHERE time_from_treatment_start = 0
)
SELECT patient_id, sample_type, time_from_treatment_start, population, share AS percentage,
       baseline_pct, share - baseline_pct AS change_pct,
       share / nullif(baseline_pct, 0) AS fold_change
FROM visits LEFT JOIN baselines USING (patient_id, sample_type, population)
WHERE time_from_treatment_start > 0
