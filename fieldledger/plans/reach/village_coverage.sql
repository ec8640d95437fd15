SELECT village, count(*) AS registered, count(*) FILTER (grouped) AS in_group, count(*) FILTER (attended) AS reached,
       count(*) FILTER (NOT grouped AND NOT attended) AS left_out, count(*) FILTER (attended) / count(*) AS coverage
FROM (
    SELECT DISTINCT id, village,
           id IN (SELECT member_id FROM belongs) AS grouped, id IN (SELECT member_id FROM attends) AS attended
    FROM person
)
GROUP BY village
