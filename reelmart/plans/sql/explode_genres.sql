SELECT * FROM genre_items
