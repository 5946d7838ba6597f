SELECT count(*) AS n_samples, sum(count)::DOUBLE / count(*) AS avg_b_cell,
       coalesce(printf('%.2f', avg_b_cell), 'nan') AS answer
FROM ($male_responder_cohort)
