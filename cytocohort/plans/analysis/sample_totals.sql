SELECT DISTINCT sample, total_count
FROM ($described_counts)
