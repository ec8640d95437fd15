-- Who is in which farmer group, and the offices they hold there.
-- This is a join of two plain scans, so Spark's adaptive execution splits a catch-all group by itself.
SELECT member_uid, member_id, is_president, is_cashier, is_secretary, group_name
FROM core.groups_members AS membership
JOIN group_register AS farmer_group ON membership.group_uid = CAST(farmer_group.id AS STRING);
