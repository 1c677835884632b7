SELECT _tf_ingestion_time, count(*) AS records, count(DISTINCT title) AS titles,
    min(day) AS first_date, max(day) AS last_date,
    avg(epoch_ms(_tf_ingestion_time * 1000)::DATE - day) AS avg_lag_days,
    count(*) - count(day) AS bad_dates,
    count(*) - count(id) AS missing_id,
    count(*) - count(title) AS missing_title,
    count(*) - count(revenue) AS missing_revenue,
    count(*) - count(theaters) AS missing_theaters,
    count(*) - count(distributor) AS missing_distributor
FROM revenue_loads
LEFT JOIN valid_days ON date = date_text
GROUP BY _tf_ingestion_time
