SELECT year, distributor, is_enriched, count(*) AS records,
    coalesce(sum(revenue), 0)::BIGINT AS revenue,
    count(DISTINCT coalesce(title, 'None')) AS movies,
    avg(theaters) AS avg_theaters, avg(imdb_rating) AS avg_rating
FROM (SELECT *, year(date)::INT AS year FROM wide_rows)
WHERE year IS NOT NULL AND distributor IS NOT NULL
GROUP BY CUBE (year, distributor, is_enriched)
HAVING count(*) > 0
