SELECT *, reported_gross - revenue AS difference,
    100.0 * revenue::DOUBLE / reported_gross AS covered_pct
FROM (
    SELECT title, coalesce(sum(revenue), 0)::BIGINT AS revenue,
        try_cast(regexp_extract(replace(box_office, ',', ''), '^\$(\d{1,18})$', 1) AS BIGINT)
            AS reported_gross
    FROM wide_rows
    GROUP BY title, box_office
)
WHERE reported_gross > 0
