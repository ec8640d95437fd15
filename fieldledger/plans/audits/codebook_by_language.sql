SELECT xform_id, field_name, value_text, language_name, label_text, count(*) AS copies
FROM xform_extracted
JOIN label_member USING (value_label)
WHERE is_text
GROUP BY ALL
