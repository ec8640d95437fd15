SELECT id, house_hold_gender FROM person WHERE is_women_headed
