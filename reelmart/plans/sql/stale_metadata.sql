SELECT title, looked_up_on, max(date) AS last_date,
    coalesce(sum(revenue) FILTER (date > looked_up_on), 0)::BIGINT AS revenue_since
FROM run_days
JOIN (
    SELECT title, epoch_ms(_tf_ingestion_time * 1000)::DATE AS looked_up_on FROM current_metadata
) USING (title)
GROUP BY title, looked_up_on
HAVING max(date) > looked_up_on + 28
