SELECT *, count(*) AS copies FROM project_activity GROUP BY ALL
