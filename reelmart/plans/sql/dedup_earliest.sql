SELECT *
FROM revenue_loads
QUALIFY row_number() OVER (
    PARTITION BY date, title
    ORDER BY _tf_ingestion_time, id DESC, revenue DESC, theaters DESC, distributor DESC,
        _tf_ingestion_date DESC
) = 1
