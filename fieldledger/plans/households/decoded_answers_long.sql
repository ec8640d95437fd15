WITH usable AS (FROM label_member WHERE is_text AND label_text <> '')
SELECT a.id, a.column_name, a.code, coalesce(wanted.label_text, english.label_text) AS label_text,
       coalesce(wanted.language_name, english.language_name) AS language_name
FROM answer a
LEFT JOIN entry e USING (column_name, code)
LEFT JOIN usable wanted ON wanted.value_label = e.value_label AND wanted.language_name = 'Bangla'
LEFT JOIN usable english ON english.value_label = e.value_label AND english.language_name = 'English'
WHERE a.code IS NOT NULL
