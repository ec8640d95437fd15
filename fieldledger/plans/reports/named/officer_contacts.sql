-- How to reach the president, cashier and secretary of each farmer group.
-- This is the source database's spelling, so the same file runs there and here.
SELECT office.member_uid,
       farmer_group.group_name AS "Group name",
       concat(person.b_first_name::text, ' ', person.b_last_name::text, ' ', person.b_middle_name::text) AS "Name",
       person.fathersname AS "Father/Husband Name",
       person.age::bigint AS "Age",
       schooling.value_label::json->>'English' AS "Education label",
       person.b_mobile_number AS Mobile,
       office.is_president,
       office.is_cashier,
       office.is_secretary
FROM core.groups_members AS office
JOIN group_register AS farmer_group ON farmer_group.id::text = office.group_uid
JOIN beneficiary AS person ON person.id::text = office.member_uid
LEFT JOIN xform_extracted AS schooling
       ON schooling.xform_id = 528
      AND schooling.field_name = 'm_info/b_info/education'
      AND schooling.value_text = person.education_id
WHERE office.is_president OR office.is_cashier OR office.is_secretary;
