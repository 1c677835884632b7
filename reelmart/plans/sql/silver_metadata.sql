SELECT *
FROM metadata_snapshots
QUALIFY _tf_ingestion_time = max(_tf_ingestion_time) OVER (PARTITION BY title)
