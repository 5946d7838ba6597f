SELECT * EXCLUDE (loadable)
FROM ($typed_load)
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY sample ORDER BY line_no) = 1
