WITH RECURSIVE holding AS (SELECT DISTINCT id, item FROM kept),
-- Each household's frequent combinations, grown by one later item at a time.
combination AS (
    SELECT DISTINCT id, CAST([] AS VARCHAR[]) AS items FROM holding
    UNION ALL
    SELECT c.id, list_append(c.items, h.item)
    FROM combination c
    JOIN holding h ON h.id = c.id AND h.item > coalesce(c.items[-1], '')
    QUALIFY 50 * count(*) OVER (PARTITION BY c.items, h.item) >= (SELECT count(DISTINCT id) FROM holding)
)
SELECT array_to_string(items, ' ') AS item_set, CAST(len(items) AS INTEGER) AS item_count, count(*) AS beneficiaries,
       count(*) / (SELECT count(DISTINCT id) FROM holding) AS support
FROM combination
WHERE len(items) > 0
GROUP BY items
