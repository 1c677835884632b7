WITH starts AS (
    SELECT title, date AS first_date,
        date - lag(date) OVER (PARTITION BY title ORDER BY date) - 1 AS pause_before
    FROM run_days
    QUALIFY pause_before IS NULL OR pause_before > 7
)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY first_date))::INT AS run_no,
    * EXCLUDE (title)
FROM (
    SELECT d.title, first_date, max(date) AS last_date, count(*) AS reported_days,
        coalesce(sum(revenue), 0)::BIGINT AS revenue, pause_before
    FROM run_days d
    ASOF JOIN starts s ON d.title = s.title AND d.date >= s.first_date
    GROUP BY ALL
)
