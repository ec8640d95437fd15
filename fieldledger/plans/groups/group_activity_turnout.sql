WITH member AS (
    SELECT DISTINCT g.number AS group_id, p.number AS member_id
    FROM groups_members
    JOIN readable g ON g.raw = group_uid
    JOIN readable p ON p.raw = member_uid
    WHERE g.number IN (SELECT id FROM group_register) AND p.number IN (SELECT id FROM beneficiary)
)
SELECT activity_id, group_id, count(DISTINCT member_id) AS attending, group_size, attending / group_size AS turnout
FROM attends
JOIN member USING (member_id)
JOIN (SELECT group_id, count(*) AS group_size FROM member GROUP BY ALL) USING (group_id)
GROUP BY 1, 2, 4
