-- The rows of `wide_rows` with their text stripped and an absent response as null.
WITH stripped AS (
    SELECT line_no, COLUMNS('^age|^time_from|_cell|monocyte')::DOUBLE,
           regexp_replace(COLUMNS('^(project|subject|condition|sex|treatment|response|sample.*)$$'),
                          $white_space, '', 'g')
    FROM wide_rows
)
SELECT line_no, project, subject, condition, age, sex, treatment,
       if(response IN ('nan', 'None', ''), NULL, response) AS response, sample, sample_type,
       time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM stripped
