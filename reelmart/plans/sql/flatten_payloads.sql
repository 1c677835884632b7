SELECT * EXCLUDE (requested_at) FROM flat_hits
