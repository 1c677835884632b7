SELECT *
FROM revenue_loads
WHERE _tf_ingestion_time > (
    SELECT coalesce(max(watermark), 0)
    FROM job_runs
    WHERE job_id = 'silver_revenues' AND status = 'success'
)
