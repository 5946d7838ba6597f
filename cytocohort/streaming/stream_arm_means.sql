SELECT population, lower(response) AS response, count(*) AS n_samples, avg(share) AS mean_pct
FROM ($sheet_shares)
GROUP BY ALL
