SELECT md5(coalesce(t.title, 'None')) AS _sk_movie, t.title,
    m.* EXCLUDE (title, website, _tf_ingestion_time, _tf_ingestion_date),
    (m.title IS NOT NULL)::INT AS is_enriched
FROM (SELECT DISTINCT title FROM revenue_loads) t
LEFT JOIN current_metadata m ON t.title = m.title
