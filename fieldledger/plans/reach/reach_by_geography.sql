SELECT CASE grouping(division_id, district_id, upazila_id)
           WHEN 0 THEN 'upazila' WHEN 1 THEN 'district' WHEN 3 THEN 'division' ELSE 'all' END AS area_level,
       division_id, district_id, upazila_id,
       count(DISTINCT activity_id) AS activities,
       count(DISTINCT id) AS total_members,
       count(DISTINCT id) FILTER (is_male) AS male_members,
       count(DISTINCT id) FILTER (is_female) AS female_members,
       count(DISTINCT id) FILTER (is_youth) AS youth_members,
       count(DISTINCT id) FILTER (is_women_headed) AS women_headed_households,
       count(DISTINCT id) FILTER (is_ethnic) AS ethnic_members
FROM attends
JOIN person ON id = member_id
GROUP BY ROLLUP (division_id, district_id, upazila_id)
HAVING count(*) > 0
