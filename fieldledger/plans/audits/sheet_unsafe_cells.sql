WITH cell AS (
    SELECT relation_name, r.id, c.key AS column_name, c.value ->> '$' AS content
    FROM (
        SELECT 'beneficiary' AS relation_name, id, to_json(b) AS cells FROM beneficiary b
        UNION ALL SELECT 'project_activity', id, to_json(a) FROM project_activity a
    ) r, json_each(cells) c
    WHERE c.type = 'VARCHAR'
)
SELECT relation_name, id, column_name, problem, count(*) AS row_count,
       CAST(max(length(content)) AS INTEGER) AS max_length
FROM (
    SELECT *, 'too_long' AS problem FROM cell WHERE length(content) > 32767
    UNION ALL SELECT *, 'control_character' FROM cell WHERE regexp_matches(content, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
    UNION ALL SELECT *, 'formula' FROM cell WHERE content LIKE '=_%'
)
GROUP BY ALL
