SELECT count(*) AS total_rows,
       count(DISTINCT if(sample IN ($missing_markers), NULL, sample)) AS unique_samples,
       5::BIGINT AS stat_rows, (SELECT answer FROM ($cohort_average)) AS answer
FROM ($described_counts)
