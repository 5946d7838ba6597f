WITH markers AS ($missing_markers), numbered AS (
    SELECT 'subset_' || subset AS table_name,
           row_number() OVER (PARTITION BY subset ORDER BY project, subject, sample) AS row_no,
           * EXCLUDE (subset)
    FROM ($baseline_subset)
)
SELECT * REPLACE (if(project IN (FROM markers), NULL, project) AS project,
                  if(subject IN (FROM markers), NULL, subject) AS subject,
                  if(sex IN (FROM markers), NULL, sex) AS sex,
                  if(sample IN (FROM markers), NULL, sample) AS sample,
                  if(response IN (FROM markers), NULL, response) AS response)
FROM numbered
