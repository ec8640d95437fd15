WITH copies AS (SELECT column_name, code, count(*) AS n FROM entry GROUP BY ALL),
-- A row that the two hidden lookups made n of would have been one without them.
shown AS (
    SELECT id, CAST(round(sum(1 / (coalesce(head.n, 1) * coalesce(unit.n, 1)))) AS BIGINT) AS shown_rows
    FROM labelled
    LEFT JOIN copies head ON head.column_name = 'house_hold_gender' AND head.code = house_hold_gender
    LEFT JOIN copies unit ON unit.column_name = 'land_unit_id' AND unit.code = land_unit_id
    GROUP BY id
),
measured AS (
    SELECT s.*,
           (SELECT count(*) FROM beneficiary b WHERE b.id = s.id) AS source_rows,
           (SELECT count(*) FROM roster WHERE member_uid = CAST(s.id AS VARCHAR)) AS memberships,
           (SELECT count(*) FROM listing l WHERE l.id = s.id) AS listing_rows
    FROM shown s
)
SELECT id, source_rows, memberships, listing_rows, listing_rows - greatest(memberships, 1) * shown_rows AS unseen_rows
FROM measured
WHERE listing_rows > 1
