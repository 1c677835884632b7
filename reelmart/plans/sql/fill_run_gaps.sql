WITH known AS (
    SELECT title, date, revenue::DOUBLE AS revenue,
        lead(date) OVER run - date AS distance, lead(revenue) OVER run AS next_revenue
    FROM run_days
    WHERE revenue IS NOT NULL
    WINDOW run AS (PARTITION BY title ORDER BY date)
)
SELECT title, date, revenue, false AS is_filled FROM known
UNION ALL
SELECT title, date + step::INT, revenue + (next_revenue - revenue) * step / distance, true
FROM known JOIN range(1, 8) steps(step) ON step < distance AND distance <= 8
