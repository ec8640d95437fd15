-- The join to the memberships multiplies rows but cannot alter a distinct count, so the Spark plan has none.
SELECT activity_id, count(DISTINCT b.id) AS total_members
FROM listed l
LEFT JOIN beneficiary b ON b.id = l.member_id
LEFT JOIN (SELECT number FROM groups_members JOIN readable ON raw = member_uid) ON number = l.member_id
WHERE activity_id IN (SELECT id FROM project_activity)
GROUP BY activity_id
