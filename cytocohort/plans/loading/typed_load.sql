SELECT line_no, project, coalesce(subject, 'nan') AS subject,
       coalesce(condition, 'nan') AS condition, trunc(age)::BIGINT AS age, sex,
       coalesce(COLUMNS(['treatment', 'response', 'sample', 'sample_type']), 'nan'),
       trunc(COLUMNS('time_from_treatment_start|_cell|monocyte'))::BIGINT,
       bad_columns = '' AS loadable
FROM ($sheet_fields)
