WITH wide_rows AS ($sheet_fields)
SELECT line_no, project, subject, condition, if(age % 1 = 0, age::BIGINT, NULL) AS age, sex,
       treatment, response, sample, sample_type,
       CASE WHEN COLUMNS('^time_from|_cell|monocyte') % 1 = 0
            THEN COLUMNS('^time_from|_cell|monocyte')::BIGINT END,
       len([x FOR x IN [age, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell,
                        monocyte] IF x <> trunc(x)]) > 0 AS has_fraction
FROM ($tidy_rows)
