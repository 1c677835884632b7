SELECT title, min(date) AS first_date, max(date) AS last_date, count(*) AS reported_days,
    max(date) - min(date) + 1 - count(*) AS missing_days,
    coalesce(max(next_date - date - 1), 0) AS longest_gap,
    100 * count(*) / (max(date) - min(date) + 1) AS coverage_pct
FROM run_days
GROUP BY title
