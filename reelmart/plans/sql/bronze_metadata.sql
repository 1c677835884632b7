SELECT * FROM landed_hits
