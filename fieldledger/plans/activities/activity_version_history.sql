WITH edit AS (
    SELECT id, updated_at, district_id, tag_name, deleted_at IS NOT NULL AS is_deleted,
           to_json((district_id, tag_name, is_deleted)) AS state
    FROM project_activity_edits
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY edit_id DESC) = 1
),
change AS (FROM edit QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at))
SELECT id AS activity_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, district_id, tag_name, is_deleted,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM change
WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)
