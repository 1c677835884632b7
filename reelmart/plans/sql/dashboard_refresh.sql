WITH chosen AS (
    SELECT * REPLACE (coalesce(revenue, 0) AS revenue)
    FROM wide_rows
    WHERE year(date) = 2024 AND genre ILIKE '%drama%'
), genres AS (
    SELECT g.genre, sum(revenue) AS revenue, avg(imdb_rating) AS rating, count(*) AS records
    FROM chosen JOIN genre_items g USING (title)
    GROUP BY g.genre
), distributors AS (
    SELECT distributor, sum(revenue) AS revenue, count(DISTINCT title) AS movies
    FROM chosen
    WHERE distributor IS NOT NULL
    GROUP BY distributor
), movies AS (
    SELECT title, sum(revenue) AS revenue, max(imdb_rating) AS rating, avg(theaters) AS theaters
    FROM chosen
    GROUP BY title
)
SELECT 'daily_revenue' AS report, date::VARCHAR AS label, sum(revenue)::DOUBLE AS value
FROM chosen GROUP BY date
UNION ALL
SELECT 'monthly_revenue', strftime(date, '%B %Y'), sum(revenue) FROM chosen GROUP BY 2
UNION ALL
SELECT 'weekday_revenue', dayname(DATE '2024-01-01' + n::INT), sum(revenue)
FROM range(7) days(n) LEFT JOIN chosen ON isodow(date) = n + 1 GROUP BY n
UNION ALL
(SELECT 'top_genres_by_revenue', genre, revenue FROM genres ORDER BY revenue DESC, genre LIMIT 10)
UNION ALL
(SELECT 'top_genres_by_rating', genre, rating
FROM genres ORDER BY round(rating, 6) DESC, genre LIMIT 10)
UNION ALL
SELECT 'genre_distribution', genre, 100 * records / sum(records) OVER ()
FROM (SELECT * FROM genres ORDER BY records DESC, genre LIMIT 8)
UNION ALL
(SELECT 'top_distributors_by_revenue', distributor, revenue
FROM distributors ORDER BY revenue DESC, distributor LIMIT 10)
UNION ALL
(SELECT 'top_distributors_by_movies', distributor, movies
FROM distributors ORDER BY movies DESC, distributor LIMIT 10)
UNION ALL
SELECT 'distributor_market_share', distributor, 100 * revenue / nullif(sum(revenue) OVER (), 0)
FROM (SELECT * FROM distributors ORDER BY revenue DESC, distributor LIMIT 8)
UNION ALL
(SELECT 'top_movies_by_revenue', title, revenue FROM movies ORDER BY revenue DESC, title LIMIT 10)
UNION ALL
(SELECT 'top_movies_by_rating', title, rating FROM movies ORDER BY rating DESC, title LIMIT 10)
UNION ALL
SELECT 'revenue_vs_rating', title, revenue
FROM movies WHERE rating IS NOT NULL AND theaters IS NOT NULL
UNION ALL
SELECT 'enrichment_coverage', 'Enriched', count(*) FROM chosen HAVING count(*) > 0
UNION ALL
SELECT 'kpi_summary',
    unnest(['total_revenue', 'unique_movies', 'avg_theaters', 'avg_rating', 'enrichment_pct']),
    unnest([
        coalesce(sum(revenue), 0), count(DISTINCT title), avg(theaters), avg(imdb_rating),
        coalesce(100 * avg(is_enriched), 0)
    ])
FROM chosen
