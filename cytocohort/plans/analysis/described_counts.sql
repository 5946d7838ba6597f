SELECT *, (sum(count) OVER (PARTITION BY sample_id))::BIGINT AS total_count,
       count::DOUBLE / nullif(total_count, 0) * 100 AS percentage, lower(response) AS arm
FROM cell_counts JOIN ($described_samples) USING (sample_id)
