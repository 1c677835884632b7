SELECT *, CASE WHEN opening_revenue > 0 THEN total_revenue / opening_revenue END AS multiple
FROM (
    SELECT title, opening_date,
        count(*) FILTER (date <= opening_date + 6) AS opening_days,
        coalesce(sum(revenue) FILTER (date <= opening_date + 6), 0)::BIGINT AS opening_revenue,
        coalesce(sum(revenue), 0)::BIGINT AS total_revenue
    FROM (SELECT *, min(date) OVER (PARTITION BY title) AS opening_date FROM run_days)
    GROUP BY title, opening_date
)
