-- The well-formed feed lines as stamped bronze rows.
SELECT id, date, title,
    try_cast(regexp_extract(revenue, '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS revenue,
    try_cast(regexp_extract(theaters, '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS theaters,
    distributor,
    batch_time AS _tf_ingestion_time,
    strftime(epoch_ms(batch_time * 1000), '%Y-%m-%d') AS _tf_ingestion_date
FROM feed_lines
WHERE well_formed
