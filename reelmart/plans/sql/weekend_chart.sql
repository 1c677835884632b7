WITH weekends AS (
    SELECT date_trunc('week', date)::DATE + 4 AS friday, title, sum(revenue)::BIGINT AS revenue,
        count(*) AS reported_days
    FROM run_days
    WHERE isodow(date) >= 5 AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT w.friday, w.title, w.revenue,
    rank() OVER (PARTITION BY w.friday ORDER BY w.revenue DESC) AS rank,
    w.reported_days,
    100 * (w.revenue / p.revenue - 1) AS change_pct
FROM weekends w
LEFT JOIN weekends p ON w.title = p.title AND w.friday = p.friday + 7 AND p.revenue > 0
