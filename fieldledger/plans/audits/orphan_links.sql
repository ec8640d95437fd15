SELECT relation_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'project_members' AS relation_name, 'project_uid' AS column_name, activity_id AS missing_id
    FROM listed WHERE activity_id NOT IN (SELECT id FROM project_activity)
    UNION ALL SELECT 'project_members', 'member_uid', member_id
    FROM listed WHERE member_id NOT IN (SELECT id FROM beneficiary)
    UNION ALL SELECT 'groups_members', 'member_uid', number
    FROM groups_members JOIN readable ON raw = member_uid WHERE number NOT IN (SELECT id FROM beneficiary)
    UNION ALL SELECT 'groups_members', 'group_uid', number
    FROM groups_members JOIN readable ON raw = group_uid WHERE number NOT IN (SELECT id FROM group_register)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
