-- The current rows, with a date that is null unless valid.
SELECT r.date AS date_text, v.day AS date, title, distributor, revenue, theaters
FROM current_rows r
LEFT JOIN valid_days v ON r.date = v.date_text
