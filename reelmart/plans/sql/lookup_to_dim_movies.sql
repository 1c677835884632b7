WITH winners AS (
    SELECT *
    FROM (
        SELECT * FROM metadata_loads
        UNION ALL BY NAME
        SELECT * EXCLUDE (requested_title) FROM landed_hits
    )
    QUALIFY row_number() OVER (
        PARTITION BY title
        ORDER BY _tf_ingestion_time DESC, year DESC, rated DESC, released DESC, runtime DESC,
            genre DESC, director DESC, writer DESC, actors DESC, plot DESC, language DESC,
            country DESC, awards DESC, poster DESC, imdb_rating DESC, rotten_tomatoes DESC,
            metacritic DESC, metascore DESC, imdb_votes DESC, imdb_id DESC, box_office DESC,
            production DESC
    ) = 1
)
SELECT md5(coalesce(t.title, 'None')) AS _sk_movie, t.title,
    m.* EXCLUDE (title, website, _tf_ingestion_time, _tf_ingestion_date) REPLACE (
        try_cast(regexp_extract(imdb_rating, '^(\d+(\.\d+)?)(/|$)', 1) AS DOUBLE) AS imdb_rating
    ),
    (m.title IS NOT NULL)::INT AS is_enriched
FROM (SELECT DISTINCT title FROM revenue_loads) t
LEFT JOIN winners m ON t.title = m.title
