SELECT batch_time, count(*) AS records,
    count(DISTINCT id) FILTER (same_id > 1) AS duplicate_ids,
    count(DISTINCT title) FILTER (same_title > 1) AS duplicate_titles,
    count(DISTINCT [title, date]) FILTER (same_pair > 1 AND title || date IS NOT NULL)
        AS duplicate_title_dates,
    count(*) - count(date) AS null_dates
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY batch_time, id) AS same_id,
        count(*) OVER (PARTITION BY batch_time, title) AS same_title,
        count(*) OVER (PARTITION BY batch_time, title, date) AS same_pair
    FROM feed_lines
    WHERE well_formed
)
GROUP BY batch_time
