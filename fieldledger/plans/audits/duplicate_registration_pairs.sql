WITH record AS (
    SELECT id, village, lower(trim(fathersname, ' ')) AS father,
           string_split(concat(lower(trim(b_first_name, ' ')), ' ', lower(trim(b_last_name, ' '))), '') AS letters
    FROM person
    WHERE trim(b_first_name, ' ') <> '' AND father <> ''
),
-- DuckDB counts edits in bytes, so each letter of a pair is first given a one-byte stand-in.
compared AS (
    SELECT a.id AS id_a, b.id AS id_b, a.letters AS letters_a, b.letters AS letters_b,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM record a
    JOIN record b ON a.village = b.village AND a.father = b.father AND a.id < b.id
)
SELECT id_a, id_b,
       CAST(min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       )) AS INTEGER) AS distance
FROM compared
GROUP BY id_a, id_b
HAVING distance <= 2
