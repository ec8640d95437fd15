SELECT activity_id, count(*) AS rows_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM listed
WHERE activity_id IS NOT NULL
GROUP BY activity_id
QUALIFY 2000 * rows_estimate >= total_rows
