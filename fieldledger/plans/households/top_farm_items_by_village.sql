SELECT village, list_name,
       CAST(row_number() OVER (PARTITION BY village, list_name ORDER BY count(DISTINCT id) DESC, item) AS INTEGER)
           AS rank_no,
       item, count(DISTINCT id) AS beneficiaries
FROM kept
GROUP BY village, list_name, item
QUALIFY rank_no <= 3
