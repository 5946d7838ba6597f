WITH baseline_rows AS ($baseline_subset)
SELECT section, metric, label, n::DOUBLE AS value FROM ($baseline_breakdowns)
UNION ALL
SELECT 'headline', 'avg_b_cell', 'all', avg_b_cell FROM ($cohort_average)
