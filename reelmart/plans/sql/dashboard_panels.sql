WITH dated AS (
    SELECT * FROM wide_rows WHERE year(date) = 2024
), chosen AS (
    SELECT * FROM dated WHERE distributor = 'Quillmarrow Pictures'
), choices(kind, value) AS (
    SELECT 'date_min', min(date)::VARCHAR FROM wide_rows
    UNION SELECT 'date_max', max(date)::VARCHAR FROM wide_rows
    UNION SELECT 'distributor', distributor FROM dated
    UNION SELECT 'genre', g.genre FROM chosen JOIN genre_items g USING (title)
), totals AS (
    SELECT title, imdb_rating, genre, is_enriched, distributor, year(min(date)) AS first_year,
        coalesce(sum(revenue), 0)::BIGINT AS revenue, avg(theaters) AS theaters
    FROM chosen
    GROUP BY ALL
), movies AS (
    -- Adding 4,999, or 5,000 after an odd digit, sends exact halves to the even digit.
    SELECT *, (abs(revenue) + 4999 + abs(revenue) // 10000 % 2) // 10000 AS hundredths,
        printf('$%s%d.%02dM', if(revenue < 0, '-', ''), hundredths // 100, hundredths % 100)
            AS revenue_text,
        coalesce(
            if(theaters < 0, '-', '') || format('{:,}', round_even(abs(theaters), 0)::BIGINT), 'N/A'
        ) AS theaters_text
    FROM totals
    WHERE title IS NOT NULL
), lines(panel, position, fields, numbers, texts) AS (
    SELECT 'data_quality_report', 1,
        [
            'fact_rows', 'movie_rows', 'distributor_rows', 'records', 'enriched_records',
            'enrichment_pct', 'missing_revenue', 'missing_theaters', 'missing_distributor'
        ],
        [
            (SELECT count(*) FROM wide_rows), (SELECT count(DISTINCT [title]) FROM wide_rows),
            (SELECT count(DISTINCT [distributor]) FROM wide_rows), count(*),
            count(*) FILTER (is_enriched = 1), coalesce(100 * avg(is_enriched), 0),
            count(*) - count(revenue), count(*) - count(theaters), count(*) - count(distributor)
        ],
        []::VARCHAR[]
    FROM chosen
    UNION ALL
    SELECT 'filter_options', row_number() OVER (PARTITION BY kind ORDER BY value), [kind], [], [value]
    FROM choices WHERE value IS NOT NULL
    UNION ALL
    SELECT 'sample_rows', row_number() OVER (ORDER BY date, title, date_text) AS place,
        ['date', 'title', 'distributor', 'revenue', 'theaters', 'imdb_rating', 'is_enriched'],
        [NULL, NULL, NULL, revenue, theaters, imdb_rating, is_enriched],
        [date::VARCHAR, title, distributor]
    FROM chosen QUALIFY place <= 20
    UNION ALL
    SELECT 'top_movies_by_revenue', row_number() OVER (ORDER BY revenue DESC, title) AS place,
        ['title', 'distributor', 'revenue', 'avg_theaters', 'imdb_rating'],
        [NULL, NULL, revenue, theaters, imdb_rating],
        [title, distributor, revenue_text, theaters_text]
    FROM movies QUALIFY place <= 10
    UNION ALL
    SELECT 'top_movies_by_rating', row_number() OVER (ORDER BY imdb_rating DESC, title) AS place,
        ['title', 'genre', 'revenue', 'imdb_rating', 'year'],
        [NULL, NULL, revenue, imdb_rating, first_year],
        [title, genre, revenue_text]
    FROM movies WHERE is_enriched = 1 QUALIFY place <= 10
)
SELECT panel, position::INT AS position, unnest(fields) AS field,
    unnest(numbers)::DOUBLE AS value_number, unnest(texts) AS value_text
FROM lines
