WITH typed AS ($typed_load), verdict AS (
    SELECT (SELECT count(*) FROM typed WHERE NOT loadable) AS n_unloadable,
           (SELECT count(*) FROM (SELECT 1 FROM typed GROUP BY sample HAVING count(*) > 1))
               AS n_repeated_samples,
           (SELECT [count(DISTINCT project), count(DISTINCT (project, subject)), count(*),
                    5 * count(*)] FROM typed) AS new_sizes,
           [(SELECT count(*) FROM projects), (SELECT count(*) FROM patients),
            (SELECT count(*) FROM samples), (SELECT count(*) FROM cell_counts)] AS old_sizes
)
SELECT unnest(['projects', 'patients', 'samples', 'cell_counts']) AS table_name,
       n_unloadable + n_repeated_samples = 0 AS accepted, n_unloadable, n_repeated_samples,
       unnest(if(accepted, new_sizes, old_sizes)) AS n_rows
FROM verdict
