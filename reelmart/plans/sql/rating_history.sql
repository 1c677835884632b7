SELECT title, (row_number() OVER history)::INT AS version, imdb_rating, rotten_tomatoes, metacritic,
    _tf_ingestion_time AS valid_from, lead(_tf_ingestion_time) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM rated_snapshots
    WINDOW loads AS (PARTITION BY title ORDER BY _tf_ingestion_time)
    QUALIFY row_number() OVER loads = 1
        OR imdb_rating IS DISTINCT FROM lag(imdb_rating) OVER loads
        OR rotten_tomatoes IS DISTINCT FROM lag(rotten_tomatoes) OVER loads
        OR metacritic IS DISTINCT FROM lag(metacritic) OVER loads
)
WINDOW history AS (PARTITION BY title ORDER BY _tf_ingestion_time)
