SELECT population, arm AS response, time_from_treatment_start, count(*) AS n_samples,
       count(DISTINCT patient_id) AS n_patients, avg(percentage) AS mean_pct,
       stddev_samp(percentage) AS sd_pct, median(percentage) AS median_pct,
       lag(avg(percentage)) OVER (PARTITION BY population, arm ORDER BY time_from_treatment_start)
           AS previous_mean_pct
FROM ($response_shares)
GROUP BY population, arm, time_from_treatment_start
