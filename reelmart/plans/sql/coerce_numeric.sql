SELECT title,
    try_cast(regexp_extract(year, '^\d{4}$') AS INT) AS release_year,
    try_cast(regexp_extract(runtime, '^(\d{1,18}) min$', 1) AS BIGINT) AS runtime_minutes,
    imdb_rating,
    try_cast(regexp_extract(rotten_tomatoes, '^(\d{1,18})%$', 1) AS BIGINT) AS rotten_tomatoes,
    try_cast(regexp_extract(metascore, '^\d{1,18}$') AS BIGINT) AS metascore,
    try_cast(regexp_extract(replace(imdb_votes, ',', ''), '^\d{1,18}$') AS BIGINT) AS imdb_votes,
    try_cast(regexp_extract(replace(box_office, ',', ''), '^\$(\d{1,18})$', 1) AS BIGINT)
        AS box_office
FROM current_metadata
