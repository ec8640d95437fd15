SELECT * FROM listed JOIN (SELECT DISTINCT id AS activity_id, project_id FROM project_activity) USING (activity_id)
