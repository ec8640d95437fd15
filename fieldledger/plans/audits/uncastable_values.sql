SELECT relation_name, column_name, raw_value,
       CASE WHEN regexp_full_match(raw_value, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
            THEN 'out_of_range' ELSE 'not_integer' END AS reason,
       count(*) AS row_count
FROM (
    SELECT 'project_members' AS relation_name, 'project_uid' AS column_name, project_uid AS raw_value
    FROM project_members
    UNION ALL SELECT 'project_members', 'member_uid', member_uid FROM project_members
    UNION ALL SELECT 'groups_members', 'member_uid', member_uid FROM groups_members
    UNION ALL SELECT 'beneficiary', 'age', age FROM beneficiary
)
WHERE raw_value IS NOT NULL AND raw_value NOT IN (SELECT raw FROM readable)
GROUP BY ALL
