SELECT date, title, _tf_ingestion_time AS changed_at,
    lag(_tf_ingestion_time) OVER history AS previous_at,
    lag(revenue) OVER history AS old_revenue, revenue AS new_revenue,
    lag(theaters) OVER history AS old_theaters, theaters AS new_theaters,
    lag(distributor) OVER history AS old_distributor, distributor AS new_distributor
FROM (
    SELECT *
    FROM revenue_loads
    QUALIFY row_number() OVER (
        PARTITION BY date, title, _tf_ingestion_time
        ORDER BY id DESC, revenue DESC, theaters DESC, distributor DESC
    ) = 1
)
WINDOW history AS (PARTITION BY date, title ORDER BY _tf_ingestion_time)
QUALIFY previous_at IS NOT NULL AND (
    old_revenue IS DISTINCT FROM new_revenue
    OR old_theaters IS DISTINCT FROM new_theaters
    OR old_distributor IS DISTINCT FROM new_distributor
)
