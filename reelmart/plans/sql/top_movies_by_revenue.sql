SELECT (row_number() OVER (ORDER BY revenue DESC, title))::INT AS rank, *
FROM (
    SELECT title, coalesce(sum(revenue), 0)::BIGINT AS revenue, avg(theaters) AS avg_theaters,
        imdb_rating,
        first(distributor ORDER BY date, distributor) FILTER (distributor IS NOT NULL)
            AS distributor
    FROM wide_rows
    WHERE title IS NOT NULL
    GROUP BY title, imdb_rating
)
QUALIFY rank <= 10
