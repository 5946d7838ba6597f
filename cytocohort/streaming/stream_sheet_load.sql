FROM ($kept_rows)
