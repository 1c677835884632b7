-- The snapshots of non-null titles, with a numeric rating.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(split_part(imdb_rating, '/', 1), '\d+(\.\d+)?')
        THEN try_cast(split_part(imdb_rating, '/', 1) AS DOUBLE) END AS imdb_rating
)
FROM metadata_snapshots
WHERE title IS NOT NULL
