SELECT date, title, revenue,
    rank() OVER (PARTITION BY date ORDER BY revenue DESC) AS rank,
    CASE WHEN theaters > 0 THEN revenue / theaters END AS per_theater,
    (sum(revenue) OVER (PARTITION BY title ORDER BY date))::BIGINT AS gross_to_date
FROM run_days
WHERE revenue IS NOT NULL
