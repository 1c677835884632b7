-- One metadata row per title and load.
SELECT *
FROM metadata_loads
QUALIFY row_number() OVER (
    PARTITION BY title, _tf_ingestion_time
    ORDER BY year DESC, rated DESC, released DESC, runtime DESC, genre DESC, director DESC,
        writer DESC, actors DESC, plot DESC, language DESC, country DESC, awards DESC, poster DESC,
        imdb_rating DESC, rotten_tomatoes DESC, metacritic DESC, metascore DESC, imdb_votes DESC,
        imdb_id DESC, box_office DESC, production DESC, website DESC, _tf_ingestion_date DESC
) = 1
