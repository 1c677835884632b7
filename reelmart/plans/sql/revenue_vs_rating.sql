SELECT title, coalesce(sum(revenue), 0)::BIGINT AS revenue, imdb_rating,
    avg(theaters) AS avg_theaters
FROM wide_rows
WHERE imdb_rating IS NOT NULL
GROUP BY title, imdb_rating
HAVING count(theaters) > 0
