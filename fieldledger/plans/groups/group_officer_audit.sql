WITH member AS (
    SELECT group_id, member_id, bool_or(is_president) IS TRUE AS president, bool_or(is_cashier) IS TRUE AS cashier,
           bool_or(is_secretary) IS TRUE AS secretary
    FROM belongs GROUP BY 1, 2
)
SELECT g.id AS group_id, count(member_id) AS members,
       count(*) FILTER (president) AS presidents,
       count(*) FILTER (cashier) AS cashiers,
       count(*) FILTER (secretary) AS secretaries,
       count(*) FILTER (president AND cashier OR president AND secretary OR cashier AND secretary)
           AS multi_office_members,
       presidents = 1 AND cashiers = 1 AND secretaries = 1 AND multi_office_members = 0 AS well_formed
FROM (SELECT DISTINCT id FROM group_register) g
LEFT JOIN member ON member.group_id = g.id
GROUP BY g.id
