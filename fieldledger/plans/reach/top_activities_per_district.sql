SELECT a.district_id,
       CAST(row_number() OVER (PARTITION BY a.district_id ORDER BY total_members DESC, activity_id DESC) AS INTEGER)
           AS rank_no,
       activity_id, total_members, total_members / reach AS district_share
FROM (SELECT district_id, activity_id, count(DISTINCT member_id) AS total_members FROM attends GROUP BY ALL) a
JOIN (SELECT district_id, count(DISTINCT member_id) AS reach FROM attends GROUP BY ALL) d
    ON a.district_id IS NOT DISTINCT FROM d.district_id
QUALIFY rank_no <= 10
