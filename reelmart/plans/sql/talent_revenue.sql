SELECT credit, person, count(DISTINCT title) AS movies,
    coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM (
    SELECT DISTINCT title, credit,
        regexp_replace(
            unnest(string_split(people, ',')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ) AS person
    FROM (
        SELECT title, unnest(['director', 'writer', 'actors']) AS credit,
            unnest([director, writer, actors]) AS people
        FROM current_metadata
    )
)
JOIN current_rows USING (title)
WHERE person NOT IN ('', 'N/A')
GROUP BY credit, person
