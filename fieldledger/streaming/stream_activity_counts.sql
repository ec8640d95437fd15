SELECT * FROM counts WHERE activity_id IN (SELECT id FROM project_activity)
