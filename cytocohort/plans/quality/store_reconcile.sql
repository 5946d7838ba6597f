WITH sheet AS (
    FROM (SELECT COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM ($kept_rows))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sample))))
), store AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ($reconstruct_wide))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sample))))
), compared AS (
    SELECT sample, count(sheet.name) > 0 AS in_sheet, count(store.name) > 0 AS in_store,
           string_agg(name, ',' ORDER BY name)
               FILTER (sheet.name = store.name AND sheet.value IS DISTINCT FROM store.value)
               AS changed_columns
    FROM sheet FULL JOIN store USING ("sample", name)
    GROUP BY ALL
)
SELECT sample,
       CASE WHEN NOT in_store THEN 'only_sheet' WHEN NOT in_sheet THEN 'only_store'
            WHEN changed_columns IS NULL THEN 'same' ELSE 'changed' END AS status,
       changed_columns
FROM compared
