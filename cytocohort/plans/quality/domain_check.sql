SELECT population, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
       count(DISTINCT sample_id) AS n_samples
FROM count_feed
WHERE population NOT IN (SELECT population FROM ($populations))
GROUP BY population
