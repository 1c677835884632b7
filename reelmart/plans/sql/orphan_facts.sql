SELECT * FROM keyed_facts ANTI JOIN stale_movie_keys USING (_sk_movie)
