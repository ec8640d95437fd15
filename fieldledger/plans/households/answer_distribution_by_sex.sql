SELECT column_name, code, gender_label, min(label_text) AS label_text, count(DISTINCT id) AS beneficiaries,
       count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY column_name, gender_label) AS share
FROM answer
LEFT JOIN entry USING (column_name, code)
GROUP BY 1, 2, 3
