SELECT district_id, member_id AS beneficiary_id,
       CAST(row_number() OVER (district ORDER BY sha256('2025-01-15:' || district_id || ':' || member_id)) AS INTEGER)
           AS draw_no,
       count(*) OVER district / least(count(*) OVER district, 50) AS sample_weight
FROM (SELECT DISTINCT district_id, member_id FROM attends WHERE district_id IS NOT NULL)
WINDOW district AS (PARTITION BY district_id)
QUALIFY draw_no <= 50
