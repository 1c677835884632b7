SELECT title, row_number() OVER (ORDER BY title) AS position, (position + 999) // 1000 AS run_no
FROM unseen_titles
LEFT JOIN latest_answers ON title = requested_title
WHERE outcome IS DISTINCT FROM 'not_found'
