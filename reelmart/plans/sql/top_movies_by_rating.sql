SELECT (row_number() OVER (ORDER BY imdb_rating DESC, title))::INT AS rank, title, imdb_rating,
    coalesce(sum(revenue), 0)::BIGINT AS revenue, genre, year(min(date))::INT AS year
FROM wide_rows
WHERE is_enriched = 1
GROUP BY title, imdb_rating, genre
QUALIFY rank <= 10
