SELECT id, education_id, label_text AS education_id_label
FROM beneficiary
LEFT JOIN entry ON column_name = 'education_id' AND code = education_id
