WITH visit AS (
    SELECT member_id, CAST(date_trunc('quarter', activity_date) AS DATE) AS quarter_start,
           min(quarter_start) OVER (PARTITION BY member_id) AS cohort_start
    FROM attends WHERE activity_date IS NOT NULL
)
SELECT cohort_start, CAST(date_diff('month', cohort_start, quarter_start) // 3 AS INTEGER) AS quarters_later,
       count(DISTINCT member_id) AS active_members, cohort_size, count(DISTINCT member_id) / cohort_size AS retention
FROM visit
JOIN (SELECT cohort_start, count(DISTINCT member_id) AS cohort_size FROM visit GROUP BY ALL) USING (cohort_start)
GROUP BY 1, 2, 4
