SELECT *, 100 * records / sum(records) OVER () AS share_pct
FROM (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, genre))::INT AS rank, genre,
        count(*) AS records
    FROM genre_rows
    GROUP BY genre
    QUALIFY rank <= 8
)
