SELECT a.id AS activity_id,
       CASE WHEN count(l.activity_id) = 0 THEN 'not_reported' ELSE 'zero_members' END AS reach_status,
       count(l.activity_id) AS listed_rows,
       count(DISTINCT l.member_id) AS unknown_members
FROM (SELECT DISTINCT id FROM project_activity WHERE id NOT IN (SELECT activity_id FROM attends)) a
LEFT JOIN listed l ON l.activity_id = a.id
GROUP BY a.id
