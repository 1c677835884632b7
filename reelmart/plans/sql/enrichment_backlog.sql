SELECT
    (SELECT count(DISTINCT title) FROM revenue_loads) AS revenue_titles,
    (SELECT count(DISTINCT title) FROM metadata_loads) AS stored_titles,
    count(*) AS new_titles,
    count(*) FILTER (outcome = 'found') AS fetched,
    count(*) FILTER (outcome IS DISTINCT FROM 'found') AS remaining
FROM unseen_titles
LEFT JOIN latest_answers ON title = requested_title
