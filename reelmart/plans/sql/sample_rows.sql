SELECT (row_number() OVER (ORDER BY date, title, date_text))::INT AS position,
    date, title, revenue, theaters, distributor, imdb_rating, is_enriched
FROM wide_rows
QUALIFY position <= 20
