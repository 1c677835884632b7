-- The non-empty lines below the headers, with their six fields if they are well formed.
SELECT * EXCLUDE (fields), fields[1] AS id, fields[2] AS date, fields[3] AS title,
    fields[4] AS revenue, fields[5] AS theaters, fields[6] AS distributor
FROM (
    SELECT *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') AS well_formed,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM revenue_feed
    WHERE line_no > 1 AND line <> ''
)
