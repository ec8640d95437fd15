SELECT k.*,
       (SELECT count(*) FROM answer a JOIN question q USING (column_name)
        WHERE k.xform_id = 528 AND q.field_name = k.field_name AND a.code = k.value_text) AS beneficiary_rows
FROM (
    SELECT xform_id, field_name, value_text, count(*) AS copies, count(DISTINCT value_label) AS distinct_labels
    FROM xform_extracted
    WHERE xform_id IS NOT NULL AND field_name IS NOT NULL AND value_text IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
) k
