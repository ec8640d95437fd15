SELECT member_id AS beneficiary_id, activity_date,
       count(DISTINCT activity_id) AS activities, count(DISTINCT district_id) AS districts
FROM attends
WHERE activity_date IS NOT NULL AND district_id IS NOT NULL
GROUP BY ALL
HAVING activities > 1 AND districts > 1
