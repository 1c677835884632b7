SELECT requested_title, outcome,
    CASE WHEN outcome = 'found' THEN body ->> 'Title' END AS title,
    CASE WHEN outcome = 'found' THEN body ->> 'imdbID' END AS imdb_id
FROM (
    SELECT title AS requested_title, body,
        CASE WHEN title > min(title) FILTER (outcome = 'rate_limited') OVER () THEN 'deferred'
            ELSE coalesce(outcome, 'error') END AS outcome
    FROM unseen_titles
    LEFT JOIN latest_answers ON title = requested_title
)
