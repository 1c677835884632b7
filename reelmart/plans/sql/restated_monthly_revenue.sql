WITH earlier AS (
    SELECT date AS date_text, title, revenue
    FROM revenue_loads
    WHERE _tf_ingestion_time < 1735689600
    QUALIFY row_number() OVER (
        PARTITION BY date, title ORDER BY _tf_ingestion_time DESC, id DESC, revenue DESC
    ) = 1
)
SELECT year(date)::INT AS year, month(date)::INT AS month,
    count(e.date_text) AS records_then, count(*) AS records_now,
    coalesce(sum(e.revenue), 0)::BIGINT AS revenue_then,
    coalesce(sum(c.revenue), 0)::BIGINT AS revenue_now,
    revenue_now - revenue_then AS revenue_change
FROM current_days c
LEFT JOIN earlier e ON c.date_text = e.date_text AND c.title IS NOT DISTINCT FROM e.title
WHERE date IS NOT NULL
GROUP BY 1, 2
