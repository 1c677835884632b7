WITH first_stamps AS (
    SELECT min(_tf_ingestion_time) AS stamp FROM revenue_loads GROUP BY date, title
), batches AS (
    SELECT _tf_ingestion_time, count(*) AS batch_rows, count(DISTINCT [date, title]) AS batch_keys,
        (SELECT count(*) FROM first_stamps WHERE stamp = _tf_ingestion_time) AS inserted
    FROM revenue_loads
    GROUP BY _tf_ingestion_time
)
SELECT *, batch_keys - inserted AS updated,
    (SELECT count(*) FROM first_stamps WHERE stamp <= _tf_ingestion_time) AS total
FROM batches
