SELECT activity_id, member_id, min(created_at) AS first_listed_at, max(created_at) AS last_listed_at,
       count(*) AS times_listed
FROM listed
WHERE activity_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY ALL
