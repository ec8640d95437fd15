SELECT CASE WHEN activity_id IS NULL THEN 'unusable_activity'
            WHEN activity_id NOT IN (SELECT id FROM project_activity) THEN 'unknown_activity'
            WHEN member_id IS NULL THEN 'unusable_member'
            WHEN member_id NOT IN (SELECT id FROM beneficiary) THEN 'unknown_member'
            WHEN sighting > 1 THEN 'repeated'
            ELSE 'counted' END AS outcome,
       CAST(date_trunc('month', created_at) AS DATE) AS entry_month,
       count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id, member_id ORDER BY created_at NULLS LAST) AS sighting
    FROM listed
)
GROUP BY ALL
