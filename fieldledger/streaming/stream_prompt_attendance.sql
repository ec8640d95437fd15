SELECT DISTINCT activity_id, member_id, a.created_at AS activity_created_at, l.created_at AS listed_at
FROM listed l
JOIN project_activity a ON a.id = l.activity_id
WHERE member_id IS NOT NULL
  AND l.created_at BETWEEN a.created_at - INTERVAL 24 HOURS AND a.created_at + INTERVAL 168 HOURS
