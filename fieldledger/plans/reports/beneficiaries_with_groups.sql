SELECT b.*, r.member_id AS card_no, r.group_name
FROM beneficiary b
LEFT JOIN roster r ON r.member_uid = CAST(b.id AS VARCHAR)
