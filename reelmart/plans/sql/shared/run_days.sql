-- The current rows that have a title and a valid date, with the title's next such date.
SELECT *, lead(date) OVER (PARTITION BY title ORDER BY date) AS next_date
FROM current_days
WHERE title IS NOT NULL AND date IS NOT NULL
