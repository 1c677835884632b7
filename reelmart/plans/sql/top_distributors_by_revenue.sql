SELECT (row_number() OVER (ORDER BY revenue DESC, distributor))::INT AS rank, *
FROM (
    SELECT distributor, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM current_rows
    WHERE distributor IS NOT NULL
    GROUP BY distributor
)
QUALIFY rank <= 10
