-- The revenue titles that no metadata row has.
SELECT title FROM revenue_loads WHERE title IS NOT NULL
EXCEPT
SELECT title FROM metadata_loads
