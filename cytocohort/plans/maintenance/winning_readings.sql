SELECT sample_id, population, count, reading_id
FROM count_feed SEMI JOIN ($populations) USING (population)
WHERE sample_id IS NOT NULL AND count IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sample_id, population ORDER BY measured_at DESC, reading_id DESC) = 1
