SELECT r.title, date, revenue, imdb_rating, m._tf_ingestion_time AS rating_time
FROM run_days r
LEFT JOIN rated_snapshots m
    ON r.title = m.title AND epoch_ms(m._tf_ingestion_time * 1000)::DATE <= r.date
QUALIFY row_number() OVER (PARTITION BY r.title, date ORDER BY m._tf_ingestion_time DESC) = 1
