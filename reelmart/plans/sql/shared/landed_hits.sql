-- The stamped hits among the latest answers for the unseen titles.
SELECT * EXCLUDE (response_id, requested_at),
    1769817600::BIGINT AS _tf_ingestion_time, '2026-01-31' AS _tf_ingestion_date
FROM flat_hits
WHERE response_id IN (SELECT response_id FROM latest_answers)
    AND requested_title IN (SELECT title FROM unseen_titles)
