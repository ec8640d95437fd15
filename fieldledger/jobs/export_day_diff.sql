WITH old_count AS (
    SELECT activity_id AS id, count(DISTINCT b.id) AS members_before
    FROM listed LEFT JOIN beneficiary b ON b.id = member_id
    WHERE (created_at IS NULL OR created_at < '2025-01-01') AND activity_id IN (SELECT id FROM project_activity)
    GROUP BY activity_id
),
compared AS (
    SELECT activity_id, members_before, total_members AS members_after,
           activity_id IN (
               SELECT id
               FROM ((FROM edited EXCEPT FROM project_activity) UNION ALL (FROM project_activity EXCEPT FROM edited))
           ) AS rows_differ
    FROM counts
    LEFT JOIN old_count ON old_count.id = activity_id
    WHERE activity_id IN (SELECT id FROM edited)
)
SELECT activity_id,
       CASE WHEN members_before IS NULL THEN 'added'
            WHEN members_before = members_after THEN 'details'
            WHEN rows_differ THEN 'both' ELSE 'members' END AS change_kind,
       members_before, members_after
FROM compared
WHERE rows_differ OR members_before IS DISTINCT FROM members_after
