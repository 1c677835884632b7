SELECT year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
    monthname(date) || ' ' || year(date) AS period, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM current_days
WHERE date IS NOT NULL
GROUP BY ALL
