SELECT id, b_first_name, b_last_name, b_middle_name, full_name FROM person
