WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[place : place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
    ]) AS shingles
    FROM worded),
postings AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no AS a, b.row_no AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable AS (
    SELECT row_no, doc_id AS other_id FROM sets
    UNION
    SELECT links.b, other_id FROM reachable JOIN links ON links.a = reachable.row_no)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row_no, min(other_id) AS component_id FROM reachable GROUP BY row_no) USING (row_no)
