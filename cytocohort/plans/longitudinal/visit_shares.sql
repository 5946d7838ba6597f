SELECT patient_id, kind AS sample_type, time_from_treatment_start, population,
       sum(count)::DOUBLE / nullif(sum(sum(count)) OVER visit, 0) * 100 AS share
FROM (SELECT *, upper(sample_type) AS kind FROM ($described_counts))
GROUP BY patient_id, kind, time_from_treatment_start, population
WINDOW visit AS (PARTITION BY patient_id, kind, time_from_treatment_start)
QUALIFY share IS NOT NULL
