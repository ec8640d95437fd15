SELECT column_name, code, value_label, count(*) AS row_count
FROM answer
JOIN (SELECT DISTINCT column_name, code, value_label FROM entry) USING (column_name, code)
JOIN document USING (value_label)
WHERE NOT well_formed AND column_name NOT IN ('house_hold_gender', 'land_unit_id')
GROUP BY ALL
