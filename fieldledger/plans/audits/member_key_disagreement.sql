SELECT loose.*, EXISTS (FROM groups_members m WHERE m.member_uid = CAST(beneficiary_id AS VARCHAR)) AS has_exact_row
FROM (
    SELECT member_uid, number AS beneficiary_id, count(*) AS row_count
    FROM groups_members
    JOIN readable ON raw = member_uid
    WHERE member_uid <> CAST(number AS VARCHAR) AND number IN (SELECT id FROM beneficiary)
    GROUP BY ALL
) loose
