SELECT id, age FROM person WHERE is_youth
