SELECT unnest(['both', 'left_only', 'right_only']) AS tag,
    unnest([count(m._sk_movie), count(*) - count(m._sk_movie), 0]) AS records
FROM keyed_facts f
LEFT JOIN stale_movie_keys m ON f._sk_movie = m._sk_movie
