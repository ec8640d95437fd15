WITH visit AS (
    SELECT DISTINCT district_id, member_id, is_female, CAST(date_trunc('month', activity_date) AS DATE) AS month_start
    FROM attends JOIN person ON id = member_id WHERE activity_date IS NOT NULL
)
SELECT m.district_id, m.month_start,
       count(DISTINCT member_id) AS members_12m, count(DISTINCT member_id) FILTER (is_female) AS female_members_12m
FROM (SELECT DISTINCT district_id, month_start FROM visit) m
JOIN visit v ON v.district_id IS NOT DISTINCT FROM m.district_id
    AND date_diff('month', v.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY 1, 2
