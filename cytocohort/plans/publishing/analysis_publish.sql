WITH counts AS ($described_counts), subsets AS ($baseline_subset),
totals(result, n_rows, total) AS (
    SELECT 'summary_table', count(*), sum(count) FROM counts
    UNION ALL SELECT 'summary_table_full', count(*), sum(total_count) FROM counts
    UNION ALL SELECT 'response_stats', count(*), sum(responders) FROM ($response_chart_feed)
    UNION ALL SELECT 'baseline_subset_pbmc', count(*), sum(b_cell)
              FROM subsets WHERE subset = 'pbmc'
    UNION ALL SELECT 'baseline_subset_wb', count(*), sum(b_cell)
              FROM subsets WHERE subset = 'wb'
    UNION ALL SELECT 'boxplot_stats', count(*), sum(n) FROM ($boxplot_stats)
    UNION ALL SELECT 'cohort_report', count(*), sum(value::BIGINT) FILTER (section <> 'headline')
              FROM ($cohort_report)
)
SELECT result, n_rows, coalesce(total, 0)::BIGINT AS control_sum
FROM totals
