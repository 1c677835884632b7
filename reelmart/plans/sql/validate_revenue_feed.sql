SELECT file_name, line_no, line,
    CASE WHEN NOT well_formed THEN 'malformed' ELSE concat_ws(
        ',',
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN date IS NULL THEN 'missing_date' END,
        CASE WHEN date IS NOT NULL AND (
            regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
            AND try_cast(date AS DATE) >= DATE '0001-01-01'
        ) IS NOT TRUE THEN 'bad_date' END,
        CASE WHEN title IS NULL THEN 'missing_title' END
    ) END AS reasons
FROM feed_lines
WHERE reasons <> ''
