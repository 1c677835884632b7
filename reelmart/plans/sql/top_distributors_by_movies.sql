SELECT (row_number() OVER (ORDER BY movies DESC, distributor))::INT AS rank, *
FROM (
    SELECT distributor, count(DISTINCT coalesce(title, 'None')) AS movies
    FROM current_rows
    WHERE distributor IS NOT NULL
    GROUP BY distributor
)
QUALIFY rank <= 10
