SELECT district_id, activity_id, member_id AS beneficiary_id, full_name, count(*) AS times_listed
FROM listed
JOIN (SELECT DISTINCT id AS activity_id, district_id FROM project_activity) USING (activity_id)
JOIN (SELECT id AS member_id, min(full_name) AS full_name FROM person GROUP BY id) USING (member_id)
GROUP BY ALL
