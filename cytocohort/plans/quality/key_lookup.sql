SELECT line_no, projects.project_id, patient_id,
       CASE WHEN patient_id IS NOT NULL THEN 'resolved'
            WHEN projects.project_id IS NOT NULL THEN 'unknown_subject'
            WHEN project IS NOT NULL THEN 'unknown_project' ELSE 'no_project' END AS status
FROM ($typed_load)
LEFT JOIN projects ON project_code = project
LEFT JOIN patients ON patients.project_id = projects.project_id AND subject_code = subject
