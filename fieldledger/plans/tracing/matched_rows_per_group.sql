SELECT id, group_name, membership_rows
FROM group_register
JOIN (SELECT group_uid, count(*) AS membership_rows FROM groups_members GROUP BY ALL) ON group_uid = CAST(id AS VARCHAR)
