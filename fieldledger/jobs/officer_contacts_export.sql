SELECT member_uid, group_name, full_name, fathersname, p.years AS age_years, e.label_text AS education_english,
       b_mobile_number, is_president, is_cashier, is_secretary
FROM roster
JOIN person p ON CAST(p.id AS VARCHAR) = member_uid
LEFT JOIN (FROM entry WHERE column_name = 'education_id') e ON e.code = p.education_id
WHERE is_president OR is_cashier OR is_secretary
