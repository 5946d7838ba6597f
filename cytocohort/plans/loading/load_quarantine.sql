SELECT line_no, source_file, if(bad_columns = '', 'repeated_sample', 'bad_field') AS reason,
       nullif(bad_columns, '') AS bad_columns,
       if(f.bad_columns = '', min(line_no) OVER (PARTITION BY f.sample, f.bad_columns), NULL)
           AS kept_line_no
FROM ($sheet_fields) f JOIN sample_sheet USING (line_no)
QUALIFY kept_line_no IS DISTINCT FROM line_no
