SELECT member_uid, member_id, is_president, is_cashier, is_secretary, group_name FROM roster
