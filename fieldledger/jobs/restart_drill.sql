SELECT id, count(*) AS row_count FROM listing GROUP BY id
