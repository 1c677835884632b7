SELECT date_text, title, distributor, revenue, theaters, date,
    year(date)::INT AS year, month(date)::INT AS month,
    monthname(date) AS month_name, dayname(date) AS day_of_week,
    release_year, genre, imdb_rating, is_enriched
FROM wide_rows
