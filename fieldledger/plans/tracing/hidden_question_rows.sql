SELECT id, house_hold_gender, land_unit_id
FROM beneficiary
LEFT JOIN entry head ON head.column_name = 'house_hold_gender' AND head.code = house_hold_gender
LEFT JOIN entry unit ON unit.column_name = 'land_unit_id' AND unit.code = land_unit_id
