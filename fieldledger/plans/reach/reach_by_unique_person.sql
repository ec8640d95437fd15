WITH identity AS (
    SELECT id, min(digits) FILTER (length(digits) >= 10 AND regexp_matches(digits, '[1-9]')) AS national_id
    FROM (SELECT id, regexp_replace(nid, '[^0-9]', '', 'g') AS digits FROM beneficiary)
    GROUP BY id
)
SELECT project_id,
       count(DISTINCT id) AS total_members,
       count(DISTINCT coalesce(national_id, 'id ' || id)) AS persons,
       count(DISTINCT id) FILTER (national_id IS NULL) AS unverified_members
FROM attends
JOIN identity ON id = member_id
GROUP BY project_id
