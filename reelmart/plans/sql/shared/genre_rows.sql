-- One row per enriched row and item of its genre list.
SELECT w.* REPLACE (g.genre AS genre)
FROM wide_rows w
JOIN genre_items g USING (title)
