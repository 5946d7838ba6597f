WITH labels AS (
    SELECT column_name, value
    FROM samples UNPIVOT (value FOR column_name IN (condition, treatment, response, sample_type))
    UNION ALL
    SELECT 'sex', sex FROM patients WHERE sex IS NOT NULL
)
SELECT column_name, value, lower(regexp_replace(value, $white_space, '', 'g')) AS canonical,
       count(*) AS n_rows,
       canonical <> lower(value) AND column_name || '=' || canonical IN (
           'condition=melanoma', 'treatment=miraclib', 'response=yes', 'response=no',
           'sample_type=pbmc', 'sample_type=wb', 'sex=m', 'sex=male') AS lost_by_padding
FROM labels
GROUP BY column_name, value
