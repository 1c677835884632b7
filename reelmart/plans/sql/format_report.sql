SELECT title, revenue, avg_theaters,
    printf('$%s%d.%02dM', if(revenue < 0, '-', ''), hundredths // 100, hundredths % 100)
        AS revenue_text,
    coalesce(
        if(avg_theaters < 0, '-', '') || format('{:,}', round_even(abs(avg_theaters), 0)::BIGINT),
        'N/A'
    ) AS theaters_text
FROM (
    -- Adding 4,999, or 5,000 after an odd digit, sends exact halves to the even digit.
    SELECT *, (abs(revenue) + 4999 + abs(revenue) // 10000 % 2) // 10000 AS hundredths
    FROM (
        SELECT title, coalesce(sum(revenue), 0)::BIGINT AS revenue, avg(theaters) AS avg_theaters
        FROM current_rows
        WHERE title IS NOT NULL
        GROUP BY title
    )
)
