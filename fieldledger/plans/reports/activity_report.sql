SELECT * FROM reported ORDER BY id DESC
