SELECT patient_id, sample_type, population, count(*) AS n_visits,
       min(time_from_treatment_start) AS first_day, max(time_from_treatment_start) AS last_day,
       regr_slope(share, time_from_treatment_start) AS slope_per_day,
       regr_intercept(share, time_from_treatment_start) AS intercept_pct
FROM ($visit_shares)
GROUP BY ALL
HAVING count(*) > 1
