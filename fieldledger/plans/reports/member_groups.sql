SELECT member_uid, member_id AS card_no, group_name FROM roster
