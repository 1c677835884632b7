SELECT job_id, min(run_time) AS first_run_time, max(run_time) AS last_run_time,
    strftime(epoch_ms(last_run_time * 1000), '%Y-%m-%d') AS last_run_date,
    last(status ORDER BY run_time, run_id) AS last_run_status,
    max(run_time) FILTER (status = 'success') AS last_success_time,
    strftime(epoch_ms(last_success_time * 1000), '%Y-%m-%d') AS last_success_date,
    coalesce(max(watermark) FILTER (status = 'success'), 0) AS watermark
FROM job_runs
GROUP BY job_id
