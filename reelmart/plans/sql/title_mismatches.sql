SELECT requested_title, title AS returned_title,
    (SELECT count(*) FROM lookup_responses r WHERE r.requested_title = h.requested_title)
        AS requests
FROM (
    SELECT *
    FROM flat_hits
    QUALIFY row_number() OVER (
        PARTITION BY requested_title ORDER BY requested_at DESC, response_id DESC
    ) = 1
) h
WHERE title <> requested_title
