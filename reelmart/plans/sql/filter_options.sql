WITH enriched AS (
    SELECT * FROM wide_rows WHERE is_enriched = 1
), dated AS (
    SELECT * FROM enriched WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
)
SELECT *
FROM (
    SELECT 'date_min' AS kind, min(date)::VARCHAR AS value FROM enriched
    UNION
    SELECT 'date_max', max(date)::VARCHAR FROM enriched
    UNION
    SELECT 'distributor', distributor FROM dated
    UNION
    SELECT 'genre', g.genre
    FROM dated JOIN genre_items g USING (title)
    WHERE distributor = 'Quillmarrow Pictures'
)
WHERE value IS NOT NULL
