WITH record AS (
    SELECT 'beneficiary' AS relation_name, id, to_json(b) AS cells FROM beneficiary b
    UNION ALL SELECT 'group_register', id, to_json(g) FROM group_register g
    UNION ALL SELECT 'project_activity', id, to_json(a) FROM project_activity a
),
repeated AS (
    SELECT relation_name, id, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
    FROM record GROUP BY ALL HAVING count(*) > 1
),
differing AS (
    SELECT r.relation_name, r.id, cell.key AS column_name
    FROM (FROM record SEMI JOIN repeated USING (relation_name, id)) r, json_each(cells) cell
    GROUP BY ALL
    HAVING count(DISTINCT [replace(cell.value, '-0.0', CASE cell.type WHEN 'DOUBLE' THEN '0.0' ELSE '-0.0' END)]) > 1
)
SELECT repeated.*, coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS differing_columns
FROM repeated
LEFT JOIN differing USING (relation_name, id)
GROUP BY ALL
