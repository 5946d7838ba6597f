WITH visits AS ($visit_shares), pairs AS (
    SELECT population, a.share AS pbmc, b.share AS wb
    FROM visits a JOIN visits b USING (patient_id, time_from_treatment_start, population)
    WHERE a.sample_type = 'PBMC' AND b.sample_type = 'WB'
)
SELECT population, count(pbmc) AS n_pairs, avg(pbmc) AS pbmc_mean_pct, avg(wb) AS wb_mean_pct,
       stddev_samp(pbmc - wb) AS sd_difference, nullif(corr(pbmc, wb), 'NaN') AS correlation
FROM ($populations) LEFT JOIN pairs USING (population)
GROUP BY population
