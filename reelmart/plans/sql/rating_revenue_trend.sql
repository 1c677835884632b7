SELECT genre, count(*) AS movies,
    CASE WHEN count(DISTINCT rating) > 1 THEN regr_slope(ln(revenue), rating) END AS slope,
    CASE WHEN count(DISTINCT rating) > 1 THEN regr_intercept(ln(revenue), rating) END AS intercept
FROM (
    SELECT title, imdb_rating AS rating, sum(revenue) AS revenue
    FROM wide_rows
    WHERE imdb_rating IS NOT NULL
    GROUP BY ALL
    HAVING sum(revenue) > 0
)
JOIN (SELECT DISTINCT title, genre FROM genre_items) USING (title)
GROUP BY genre
