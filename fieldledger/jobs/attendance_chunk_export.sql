SELECT row_no // 50000 + 1 AS chunk_no, min(row_no) AS start_row, count(*) AS row_count,
       first(activity_id ORDER BY row_no) AS first_id, last(activity_id ORDER BY row_no) AS last_id
FROM (SELECT activity_id, row_number() OVER (ORDER BY activity_id DESC NULLS FIRST) - 1 AS row_no FROM listed)
GROUP BY chunk_no
