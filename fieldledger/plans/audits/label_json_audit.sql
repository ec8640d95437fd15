SELECT xform_id, field_name, value_text,
       CASE WHEN x.value_label IS NULL THEN 'missing'
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT is_object THEN 'not_object'
            WHEN label_text IS NULL THEN 'no_label'
            WHEN NOT is_text THEN 'not_text'
            ELSE 'ok' END AS label_status,
       CASE WHEN is_text THEN label_text END AS english_label
FROM xform_extracted x
LEFT JOIN document d ON d.value_label = x.value_label
LEFT JOIN label_member m ON m.value_label = x.value_label AND language_name = 'English'
