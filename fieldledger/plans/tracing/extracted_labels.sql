SELECT x.*, label_text AS label
FROM xform_extracted x
LEFT JOIN label_member m ON m.value_label = x.value_label AND language_name = 'English'
