SELECT kept.project, kept.subject, stored.age AS kept_age, stored.sex AS kept_sex,
       count(*) AS n_rows,
       count(*) FILTER (kept.age IS DISTINCT FROM stored.age) AS n_other_age,
       count(*) FILTER (kept.sex IS DISTINCT FROM stored.sex) AS n_other_sex
FROM ($kept_rows) kept JOIN ($loaded_rows) stored USING (line_no)
GROUP BY ALL
HAVING count(DISTINCT (kept.age, kept.sex)) > 1
