WITH baseline AS (
    SELECT lower(condition) AS c, lower(treatment) AS t, arm AS r, lower(sample_type) AS k,
           if(lower(sex) IN ('m', 'male'), 'male', 'other') AS s, population, patient_id, count
    FROM ($described_counts)
    WHERE time_from_treatment_start = 0
)
SELECT coalesce(c, 'ALL') AS condition, coalesce(t, 'ALL') AS treatment,
       coalesce(r, 'ALL') AS response, coalesce(k, 'ALL') AS sample_type,
       coalesce(s, 'ALL') AS sex_group, population, count(*) AS n_samples,
       count(DISTINCT patient_id) AS n_patients, avg(count) AS avg_count
FROM baseline
GROUP BY population, CUBE (c, t, r, k, s)
