SELECT (row_number() OVER (ORDER BY revenue DESC, genre))::INT AS rank, *
FROM (SELECT genre, coalesce(sum(revenue), 0)::BIGINT AS revenue FROM genre_rows GROUP BY genre)
QUALIFY rank <= 10
