SELECT sample_id AS sample, (sum(merged.count) OVER whole)::BIGINT AS total_count, population,
       merged.count,
       merged.count::DOUBLE / nullif(sum(merged.count) OVER whole, 0) * 100 AS percentage,
       stored.percentage AS old_percentage
FROM ($count_upsert) merged
SEMI JOIN ($described_samples) USING (sample_id)
LEFT JOIN ($described_counts) stored USING (sample_id, population)
WINDOW whole AS (PARTITION BY sample_id)
QUALIFY bool_or(action <> 'unchanged') OVER whole
