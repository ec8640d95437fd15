SELECT column_name, code, CASE WHEN labels IS NULL THEN 'no_entry' ELSE 'no_label' END AS reason, count(*) AS row_count
FROM answer
LEFT JOIN (SELECT column_name, code, count(label_text) AS labels FROM entry GROUP BY ALL) USING (column_name, code)
WHERE code IS NOT NULL AND coalesce(labels, 0) = 0
GROUP BY ALL
