WITH bad AS (
    SELECT max(_tf_ingestion_time) AS stamp FROM revenue_loads WHERE _tf_ingestion_time < 1751328000
), repaired AS (
    SELECT *
    FROM revenue_loads
    WHERE _tf_ingestion_time <> (SELECT stamp FROM bad)
    QUALIFY row_number() OVER (
        PARTITION BY date, title
        ORDER BY _tf_ingestion_time DESC, id DESC, revenue DESC, theaters DESC, distributor DESC
    ) = 1
)
SELECT c.date, c.title, if(r._tf_ingestion_time IS NULL, 'removed', 'restored') AS action,
    c.revenue AS withdrawn_revenue, r.id, r.revenue, r.theaters, r.distributor, r._tf_ingestion_time
FROM current_rows c
LEFT JOIN repaired r ON c.date IS NOT DISTINCT FROM r.date AND c.title IS NOT DISTINCT FROM r.title
WHERE c._tf_ingestion_time = (SELECT stamp FROM bad)
