SELECT id AS beneficiary_id,
       count(DISTINCT activity_id) AS activities,
       count(DISTINCT broad_activity_id) AS broad_activities,
       min(activity_date) AS first_date,
       max(activity_date) AS last_date,
       first(activity_id ORDER BY activity_date DESC, activity_id DESC) FILTER (activity_date IS NOT NULL)
           AS last_activity_id
FROM beneficiary
LEFT JOIN attends ON member_id = id
GROUP BY id
