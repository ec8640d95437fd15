WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY agency_id) AS members
    FROM (SELECT DISTINCT agency_id, member_id FROM attends)
)
SELECT a.agency_id AS agency_a, b.agency_id AS agency_b, a.members AS members_a, b.members AS members_b,
       count(*) AS shared_members, count(*) / (a.members + b.members - count(*)) AS overlap_share
FROM served a
JOIN served b ON a.member_id = b.member_id AND a.agency_id < b.agency_id
GROUP BY 1, 2, 3, 4
