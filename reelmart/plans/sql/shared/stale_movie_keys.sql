-- The keys of a movie dimension that was last built on 2025-10-01.
SELECT DISTINCT md5(coalesce(title, 'None')) AS _sk_movie
FROM revenue_loads
WHERE _tf_ingestion_time < 1759276800
