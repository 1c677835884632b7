-- Every logged answer with its outcome, and its body if that is a JSON object.
SELECT *,
    CASE
        WHEN body IS NULL THEN 'error'
        WHEN (body ->> 'Response') IS DISTINCT FROM 'False' THEN 'found'
        WHEN (body ->> 'Error') ILIKE '%limit%' THEN 'rate_limited'
        ELSE 'not_found'
    END AS outcome
FROM (
    SELECT * EXCLUDE (payload),
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
            THEN try_cast(payload AS JSON) END AS body
    FROM lookup_responses
)
