SELECT * FROM listed LEFT JOIN (SELECT DISTINCT id AS beneficiary_id FROM beneficiary) ON beneficiary_id = member_id
