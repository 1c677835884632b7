WITH incoming AS (
    SELECT *
    FROM revenue_corrections
    QUALIFY row_number() OVER (
        PARTITION BY date, title
        ORDER BY _tf_ingestion_time DESC, id DESC, distributor DESC, revenue DESC
    ) = 1
)
SELECT effect, count(*) AS records, if(effect = 'stale', 0, sum(change))::BIGINT AS revenue_change
FROM (
    SELECT coalesce(i.revenue, 0) - coalesce(s.revenue, 0) AS change,
        CASE
            WHEN s._tf_ingestion_time IS NULL THEN 'new'
            WHEN s._tf_ingestion_time > i._tf_ingestion_time THEN 'stale'
            WHEN s.revenue IS DISTINCT FROM i.revenue THEN 'restated'
            ELSE 'confirmed'
        END AS effect
    FROM incoming i
    LEFT JOIN current_rows s
        ON i.date IS NOT DISTINCT FROM s.date AND i.title IS NOT DISTINCT FROM s.title
)
GROUP BY effect
