SELECT g.id AS group_id, min(group_name) AS group_name,
       count(DISTINCT p.id) AS total_members,
       count(DISTINCT p.id) FILTER (is_male) AS male_members,
       count(DISTINCT p.id) FILTER (is_female) AS female_members,
       count(DISTINCT p.id) FILTER (is_youth) AS youth_members,
       count(DISTINCT p.id) FILTER (is_women_headed) AS women_headed_households,
       count(DISTINCT p.id) FILTER (is_ethnic) AS ethnic_members
FROM group_register g
LEFT JOIN belongs m ON m.group_id = g.id
LEFT JOIN person p ON p.id = m.member_id
GROUP BY g.id
