SELECT n::INT + 1 AS day_no, dayname(DATE '2024-01-01' + n::INT) AS day_of_week,
    CASE WHEN count(date) > 0 THEN coalesce(sum(revenue), 0)::BIGINT END AS revenue
FROM range(7) days(n)
LEFT JOIN current_days ON isodow(date) = n + 1
GROUP BY n
