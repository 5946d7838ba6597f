SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
       coalesce(typed.project, 'nan') AS project,
       count(*) AS n_rows, count(*) FILTER (NOT loadable) AS n_unloadable
FROM ($typed_load) typed JOIN sample_sheet USING (line_no)
WHERE sent_at IS NOT NULL
GROUP BY ALL
