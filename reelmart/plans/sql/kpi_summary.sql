SELECT coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
    count(DISTINCT coalesce(title, 'None')) AS unique_movies,
    avg(theaters) AS avg_theaters,
    avg(imdb_rating) AS avg_rating,
    coalesce(100 * avg(is_enriched), 0) AS enrichment_pct
FROM wide_rows
