-- The date texts of the loads that are real days written as yyyy-MM-dd.
SELECT DISTINCT date AS date_text, try_cast(date AS DATE) AS day
FROM revenue_loads
WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) >= DATE '0001-01-01'
