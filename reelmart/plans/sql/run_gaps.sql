SELECT title, date + 1 AS gap_start, next_date - 1 AS gap_end, next_date - date - 1 AS missing_days
FROM run_days
WHERE next_date > date + 1
