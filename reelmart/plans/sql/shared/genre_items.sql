-- The trimmed items of each title's genre list.
SELECT title, generate_subscripts(string_split(genre, ','), 1)::INT AS position,
    regexp_replace(unnest(string_split(genre, ',')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS genre
FROM current_metadata
