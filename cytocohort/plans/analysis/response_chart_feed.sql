SELECT population, position,
       ['B Cell', 'Cd8 T Cell', 'Cd4 T Cell', 'Nk Cell', 'Monocyte'][position] AS label,
       avg(percentage) FILTER (arm = 'yes') AS responders_mean_pct,
       avg(percentage) FILTER (arm = 'no') AS non_responders_mean_pct,
       count(*) FILTER (arm = 'yes') AS responders,
       count(*) FILTER (arm = 'no') AS non_responders,
       coalesce(responders / nullif(count(arm), 0) * 100, 0) AS percent_responders
FROM ($populations) LEFT JOIN ($response_shares) USING (population)
GROUP BY population, position
