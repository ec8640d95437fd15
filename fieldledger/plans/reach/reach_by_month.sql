WITH visit AS (
    SELECT DISTINCT project_id, member_id, CAST(date_trunc('month', activity_date) AS DATE) AS month_start
    FROM attends WHERE activity_date IS NOT NULL
)
SELECT m.project_id, m.month_start,
       count(DISTINCT member_id) FILTER (v.month_start = m.month_start) AS members,
       count(DISTINCT member_id) - count(DISTINCT member_id) FILTER (v.month_start < m.month_start) AS new_members,
       count(DISTINCT member_id) AS cumulative_members
FROM (SELECT DISTINCT project_id, month_start FROM visit) m
JOIN visit v ON v.project_id IS NOT DISTINCT FROM m.project_id AND v.month_start <= m.month_start
GROUP BY 1, 2
