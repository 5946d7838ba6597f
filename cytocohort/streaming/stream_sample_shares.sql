SELECT sample_id, (sum(count) OVER whole)::BIGINT AS total_count, population, count,
       count::DOUBLE / nullif(total_count, 0) * 100 AS percentage
FROM ($winning_readings)
WINDOW whole AS (PARTITION BY sample_id)
QUALIFY count(*) OVER whole = 5
