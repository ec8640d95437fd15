SELECT p.id,
       string_agg(DISTINCT full_name, ' | ' ORDER BY full_name) AS full_name,
       count(DISTINCT g.id) AS group_count,
       string_agg(DISTINCT group_name, ' | ' ORDER BY group_name) AS group_names,
       string_agg(DISTINCT group_type_id_label, ' | ' ORDER BY group_type_id_label) AS group_type,
       string_agg(DISTINCT education_id_label, ' | ' ORDER BY education_id_label) AS education,
       string_agg(DISTINCT marital_status_id_label, ' | ' ORDER BY marital_status_id_label) AS marital_status,
       string_agg(DISTINCT ethnicity_label, ' | ' ORDER BY ethnicity_label) AS ethnicity
FROM labelled p
LEFT JOIN belongs m ON m.member_id = p.id
LEFT JOIN group_register g ON g.id = m.group_id
GROUP BY p.id
