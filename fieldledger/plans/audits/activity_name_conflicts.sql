WITH pair AS (
    SELECT 'project_id' AS id_column, project_id AS id_value, project_name AS name FROM project_activity
    UNION ALL SELECT 'agency_id', agency_id, agency_name FROM project_activity
    UNION ALL SELECT 'broad_activity_id', broad_activity_id, broad_activity_name FROM project_activity
    UNION ALL SELECT 'sub_activity_id', sub_activity_id, sub_activity_name FROM project_activity
    UNION ALL SELECT 'sub_activity_name_id', sub_activity_name_id, sub_activity_type_name FROM project_activity
    UNION ALL SELECT 'location_id', location_id, location_name FROM project_activity
    UNION ALL SELECT 'division_id', division_id, division_name FROM project_activity
    UNION ALL SELECT 'district_id', district_id, district_name FROM project_activity
    UNION ALL SELECT 'upazila_id', upazila_id, upazila_name FROM project_activity
)
SELECT id_column, id_value, count(*) AS name_count, first(name ORDER BY n DESC, name) AS usual_name,
       CAST(sum(n) - max(n) AS BIGINT) AS other_rows
FROM (SELECT *, count(*) AS n FROM pair WHERE id_value IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
