SELECT file_name, column_name,
    CASE
        WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?\d{1,18}(\.\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    inferred_type = if(column_name IN ('revenue', 'theaters'), 'bigint', 'string')
        AS matches_declared
FROM (
    SELECT file_name,
        unnest(['id', 'date', 'title', 'revenue', 'theaters', 'distributor']) AS column_name,
        unnest([id, date, title, revenue, theaters, distributor]) AS value
    FROM feed_lines
    WHERE well_formed
)
GROUP BY file_name, column_name
