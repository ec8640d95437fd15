SELECT column_name, code, value_label FROM entry
