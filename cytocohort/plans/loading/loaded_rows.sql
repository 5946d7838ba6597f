-- The kept rows with the ids, age and sex that the store gives them.
SELECT * REPLACE (first_value(age) OVER patient AS age, first_value(sex) OVER patient AS sex),
       dense_rank() OVER (ORDER BY project) AS project_id,
       dense_rank() OVER (ORDER BY project, subject) AS patient_id
FROM ($kept_rows)
WINDOW patient AS (PARTITION BY project, subject ORDER BY line_no)
