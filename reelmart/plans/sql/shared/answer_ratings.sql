-- The last value that each answer gives for each of the three rating sources.
SELECT response_id,
    arg_max(value, position) FILTER (target = 'imdb') AS imdb,
    arg_max(value, position) FILTER (target = 'rotten_tomatoes') AS rotten_tomatoes,
    arg_max(value, position) FILTER (target = 'metacritic') AS metacritic
FROM (
    SELECT response_id, position, coalesce(entry ->> 'Value', '') AS value,
        entry ->> 'Source' AS source,
        CASE
            WHEN source LIKE '%Internet Movie Database%' OR source LIKE '%IMDb%' THEN 'imdb'
            WHEN source LIKE '%Rotten Tomatoes%' THEN 'rotten_tomatoes'
            WHEN source LIKE '%Metacritic%' THEN 'metacritic'
        END AS target
    FROM (
        SELECT response_id, unnest(json_extract(body, '$.Ratings[*]')) AS entry,
            generate_subscripts(json_extract(body, '$.Ratings[*]'), 1) AS position
        FROM labelled_answers
    )
)
GROUP BY response_id
