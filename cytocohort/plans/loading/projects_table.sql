SELECT DISTINCT project_id, project AS project_code
FROM ($loaded_rows)
