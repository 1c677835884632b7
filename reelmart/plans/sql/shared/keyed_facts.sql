-- The current rows with their hashed keys.
SELECT md5(coalesce(title, 'None') || '|' || coalesce(date, 'None')) AS _sk_revenue_id,
    md5(coalesce(title, 'None')) AS _sk_movie,
    md5(coalesce(distributor, 'None')) AS _sk_distributor,
    date, revenue, theaters
FROM current_rows
