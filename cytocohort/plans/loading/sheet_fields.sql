-- The sheet's rows with missing text as null, and numbers as doubles or else null.
WITH given AS (
    SELECT line_no,
           CASE WHEN COLUMNS(* EXCLUDE (line_no, sent_at)) NOT IN ($missing_markers)
                THEN COLUMNS(* EXCLUDE (line_no, sent_at)) END
    FROM sample_sheet
), parsed AS (
    -- A value that isn't whole, though its nearest double is, moves off that whole number.
    SELECT *, [
        CASE WHEN n.nearest <> trunc(n.nearest) OR trim(n.fraction, '0') = '' THEN n.nearest
             WHEN n.nearest = 0 THEN (n.sign || '2.2250738585072014e-308')::DOUBLE
             ELSE n.nearest * (1 + if(n.fraction >= '5', -1, 1) * pow(2, -52)) END
        FOR n IN [
            {'nearest': TRY_CAST(m.value AS DOUBLE), 'sign': m.sign,
             'fraction': ('0' || replace(m.digits, '.', ''))[least(greatest(
                 strpos(m.digits || '.', '.') + 1 + coalesce(TRY_CAST(m.power AS DOUBLE), 0),
                 1), 2e9)::BIGINT:]}
            FOR m IN [regexp_extract(
                COLUMNS('^(age|time_from_treatment_start|.*_cell|monocyte)'),
                '^ *(([+-]?)([0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]([+-]?[0-9]+))?) *\z',
                ['value', 'sign', 'digits', 'power'])]]
    ][1] AS "number_\1"
    FROM given
), fields AS (
    SELECT line_no, project, subject, condition, sex, treatment, response, sample, sample_type,
           CASE WHEN abs(COLUMNS('^number_(.*)')) < 1e15 THEN COLUMNS('^number_(.*)') END AS "\1",
           parsed.age IS NOT NULL AS age_given
    FROM parsed
)
SELECT line_no, project, subject, condition, age, sex, treatment, response, sample, sample_type,
       time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte,
       concat_ws(',', if(age_given AND age IS NULL, 'age', NULL),
                      if(b_cell IS NULL, 'b_cell', NULL),
                      if(cd4_t_cell IS NULL, 'cd4_t_cell', NULL),
                      if(cd8_t_cell IS NULL, 'cd8_t_cell', NULL),
                      if(monocyte IS NULL, 'monocyte', NULL),
                      if(nk_cell IS NULL, 'nk_cell', NULL),
                      if(project IS NULL, 'project', NULL),
                      if(time_from_treatment_start IS NULL, 'time_from_treatment_start', NULL)
       ) AS bad_columns
FROM fields
