SELECT * REPLACE (
    nullif(id, '') AS id, nullif(date, '') AS date, nullif(title, '') AS title,
    nullif(distributor, '') AS distributor, nullif(_tf_ingestion_date, '') AS _tf_ingestion_date
)
FROM revenue_loads
