-- DuckDB's levenshtein counts bytes, so it only preselects; edits are then tried by code point.
WITH folded AS (
    SELECT title, is_stored,
        translate(
            regexp_replace(title, '[\x00-/:-@\[-`{-\x7F]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM (
        SELECT title, false AS is_stored FROM unseen_titles
        UNION
        SELECT title, true FROM metadata_loads
    )
), pairs AS (
    SELECT n.title, s.title AS stored_title, n.name AS a, s.name AS b,
        unnest(range(length(n.name) + 1)) AS cut
    FROM folded n JOIN folded s ON abs(length(n.name) - length(s.name)) <= 1
    WHERE NOT n.is_stored AND s.is_stored AND n.name <> '' AND s.name <> ''
        AND levenshtein(n.name, s.name) <= 4
)
SELECT title, stored_title, (a <> b)::INT AS distance
FROM pairs
WHERE left(a, cut) = left(b, cut) AND (
    substr(a, cut + 2) IN (substr(b, cut + 1), substr(b, cut + 2))
    OR substr(a, cut + 1) = substr(b, cut + 2)
)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY a <> b, stored_title) = 1
