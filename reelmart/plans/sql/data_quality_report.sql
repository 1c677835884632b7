SELECT
    (SELECT count(*) FROM current_rows) AS fact_rows,
    (SELECT count(*) FROM (SELECT DISTINCT title FROM current_rows)) AS movie_rows,
    (SELECT count(*) FROM (SELECT DISTINCT distributor FROM current_rows)) AS distributor_rows,
    count(*) AS records,
    count(*) FILTER (is_enriched = 1) AS enriched_records,
    coalesce(100 * avg(is_enriched), 0) AS enrichment_pct,
    count(*) - count(revenue) AS missing_revenue,
    count(*) - count(theaters) AS missing_theaters,
    count(*) - count(distributor) AS missing_distributor
FROM wide_rows
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
