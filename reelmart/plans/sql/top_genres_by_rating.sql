SELECT (row_number() OVER (ORDER BY round(avg_rating, 6) DESC, genre))::INT AS rank, *
FROM (SELECT genre, avg(imdb_rating) AS avg_rating FROM genre_rows GROUP BY genre)
QUALIFY rank <= 10
