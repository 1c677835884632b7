SELECT step, filter_name, count(passed) AS records, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM (VALUES (0, 'all'), (1, 'enriched'), (2, 'date_range'), (3, 'distributor'), (4, 'genre'))
    steps(step, filter_name)
LEFT JOIN (
    SELECT revenue,
        CASE
            WHEN is_enriched = 0 THEN 0
            WHEN (date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30') IS NOT TRUE THEN 1
            WHEN distributor IS DISTINCT FROM 'Quillmarrow Pictures' THEN 2
            WHEN (genre ILIKE '%music%') IS NOT TRUE THEN 3
            ELSE 4
        END AS passed
    FROM wide_rows
) ON passed >= step
GROUP BY step, filter_name
