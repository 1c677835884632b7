-- The most recent answer for each requested title.
SELECT *
FROM labelled_answers
QUALIFY row_number() OVER (
    PARTITION BY requested_title ORDER BY requested_at DESC, response_id DESC
) = 1
