SELECT district_id, CAST(created_at AS DATE) AS entry_date, count(*) AS listed_rows,
       count(DISTINCT activity_id) AS activities, count(DISTINCT member_id) AS listed_members
FROM listed
JOIN (SELECT DISTINCT id AS activity_id, district_id FROM project_activity) USING (activity_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
