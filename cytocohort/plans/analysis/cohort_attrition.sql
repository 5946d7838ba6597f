WITH cohorts(cohort, criteria) AS (VALUES
    ('response', ['all', 'condition', 'treatment', 'sample_type', 'response']),
    ('baseline', ['all', 'condition', 'treatment', 'sample_type', 'time_from_treatment_start']),
    ('headline',
     ['all', 'condition', 'sample_type', 'response', 'time_from_treatment_start', 'sex'])
), steps AS (
    SELECT cohort, unnest(range(len(criteria)))::INTEGER AS step, unnest(criteria) AS criterion
    FROM cohorts
), counted AS (
    SELECT DISTINCT sample_id, patient_id, lower(condition) = 'melanoma' AS melanoma,
           lower(treatment) = 'miraclib' AS treated, upper(sample_type) AS kind, arm,
           time_from_treatment_start = 0 AS day_0,
           coalesce(lower(sex) IN ('m', 'male'), false) AS male
    FROM ($described_counts)
), checks(cohort, patient_id, passed) AS (
    SELECT 'response', patient_id, [melanoma, treated, kind = 'PBMC', arm IN ('yes', 'no')]
    FROM counted
    UNION ALL
    SELECT 'baseline', patient_id, [melanoma, treated, kind IN ('PBMC', 'WB'), day_0]
    FROM counted
    UNION ALL
    SELECT 'headline', patient_id, [melanoma, kind = 'PBMC', arm = 'yes', day_0, male]
    FROM counted
)
SELECT steps.*, count(patient_id) AS n_samples, count(DISTINCT patient_id) AS n_patients
FROM steps
LEFT JOIN checks ON checks.cohort = steps.cohort AND list_position(passed || [false], false) > step
GROUP BY ALL
