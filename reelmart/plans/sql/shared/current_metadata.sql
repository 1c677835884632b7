-- The latest metadata per non-null title.
SELECT *
FROM rated_snapshots
QUALIFY _tf_ingestion_time = max(_tf_ingestion_time) OVER (PARTITION BY title)
