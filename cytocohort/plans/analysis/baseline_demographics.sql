WITH members AS (
    SELECT DISTINCT upper(sample_type) AS sample_type, lower(response) AS response, patient_id,
           sex, age
    FROM ($described_samples)
    WHERE in_baseline
)
SELECT sample_type, response, count(*) AS n_patients,
       count(*) FILTER (lower(sex) IN ('m', 'male')) AS n_male,
       count(*) - count(sex) AS n_sex_missing, count(*) - count(age) AS n_age_missing,
       avg(age) AS mean_age, stddev_samp(age) AS sd_age, median(age::DOUBLE) AS median_age
FROM members
GROUP BY sample_type, response
