SELECT counts.*, total_members IS DISTINCT FROM members_before AS changed
FROM counts
LEFT JOIN (
    SELECT activity_id, count(DISTINCT b.id) AS members_before
    FROM listed LEFT JOIN beneficiary b ON b.id = member_id
    WHERE created_at IS NULL OR created_at < '2024-12-01'
    GROUP BY activity_id
) USING (activity_id)
WHERE activity_id IN (SELECT id FROM project_activity)
