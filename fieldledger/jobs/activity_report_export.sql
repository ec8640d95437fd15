SELECT * FROM reported
