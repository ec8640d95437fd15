SELECT * FROM project_activity ORDER BY id DESC NULLS FIRST
