-- The current rows with their metadata.
SELECT r.*, m.year AS release_year, genre, imdb_rating, director, writer, actors, box_office,
    (m.title IS NOT NULL)::INT AS is_enriched
FROM current_days r
LEFT JOIN current_metadata m ON r.title = m.title
