SELECT distributor,
    (row_number() OVER (PARTITION BY distributor ORDER BY revenue DESC, title))::INT AS rank,
    title, revenue
FROM (
    SELECT distributor, title, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM current_rows
    WHERE distributor IS NOT NULL AND title IS NOT NULL
    GROUP BY distributor, title
)
QUALIFY rank <= 10
