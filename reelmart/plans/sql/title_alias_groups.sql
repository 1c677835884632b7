WITH RECURSIVE identified AS (
    SELECT title, imdb_id FROM metadata_loads UNION SELECT title, imdb_id FROM flat_hits
), links AS (
    SELECT a.title AS here, b.title AS there
    FROM identified a JOIN identified b USING (imdb_id)
    WHERE imdb_id NOT IN ('', 'N/A')
    UNION SELECT requested_title, title FROM flat_hits
    UNION SELECT title, requested_title FROM flat_hits
), reached(title, other) AS (
    SELECT title, title
    FROM (SELECT title FROM identified UNION SELECT requested_title FROM flat_hits)
    WHERE title IS NOT NULL
    UNION
    SELECT title, there FROM reached JOIN links ON other = here WHERE there IS NOT NULL
)
SELECT title, min(other) AS group_title, count(*) AS group_size
FROM reached
GROUP BY title
