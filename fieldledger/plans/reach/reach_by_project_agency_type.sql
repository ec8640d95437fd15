SELECT ['pab', 'pa', 'pb', 'p', 'ab', 'a', 'b', 'all'][grouping(project_id, agency_id, broad_activity_id) + 1]
           AS grouped_by,
       project_id, agency_id, broad_activity_id,
       count(DISTINCT activity_id) AS activities,
       count(DISTINCT id) AS total_members,
       count(DISTINCT (activity_id, id)) AS attendances,
       count(DISTINCT id) FILTER (is_female) / count(DISTINCT id) AS female_share
FROM attends
JOIN person ON id = member_id
GROUP BY CUBE (project_id, agency_id, broad_activity_id)
HAVING count(*) > 0
