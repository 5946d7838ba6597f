SELECT DISTINCT reading_id, sample_id, population, count,
       CASE WHEN sample_id IS NULL OR population IS NULL OR count IS NULL OR measured_at IS NULL
                THEN 'null_field'
            WHEN population NOT IN (SELECT population FROM ($populations)) THEN 'bad_population'
            WHEN sample_id NOT IN (SELECT sample_id FROM samples) THEN 'unknown_sample'
            ELSE 'accepted' END AS status
FROM count_feed
