WITH refreshes(refresh_no, cutoff) AS (
    VALUES (1, 1704067200), (2, 1735689600), (3, NULL), (4, NULL)
), silver AS (
    SELECT refresh_no, title, revenue, distributor
    FROM refreshes JOIN revenue_loads ON cutoff IS NULL OR _tf_ingestion_time < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY refresh_no, date, title
        ORDER BY _tf_ingestion_time DESC, id DESC, revenue DESC, theaters DESC, distributor DESC
    ) = 1
), known AS (
    SELECT DISTINCT refresh_no, title, 1 AS is_known
    FROM refreshes JOIN metadata_loads ON cutoff IS NULL OR _tf_ingestion_time < cutoff
), stored AS (
    SELECT refresh_no, unnest(['silver_revenues', 'fact_revenues']) AS table_name, revenue,
        0 AS enriched
    FROM silver
    UNION ALL
    SELECT refresh_no, 'silver_metadata', 0, 0 FROM known
    UNION ALL
    SELECT refresh_no, 'dim_distributor', 0, 0 FROM silver GROUP BY refresh_no, distributor
    UNION ALL
    SELECT refresh_no, 'dim_movies', 0, coalesce(max(is_known), 0)
    FROM silver LEFT JOIN known USING (refresh_no, title)
    GROUP BY refresh_no, title
), names(table_name, has_revenue, has_enriched) AS (
    VALUES ('silver_revenues', true, false), ('silver_metadata', false, false),
        ('fact_revenues', true, false), ('dim_movies', false, true),
        ('dim_distributor', false, false)
)
SELECT refresh_no, table_name, count(stored.enriched) AS row_count,
    if(has_revenue, coalesce(sum(stored.revenue), 0), NULL)::BIGINT AS revenue,
    if(has_enriched, coalesce(sum(stored.enriched), 0), NULL)::BIGINT AS enriched
FROM (SELECT * FROM refreshes, names) LEFT JOIN stored USING (refresh_no, table_name)
GROUP BY refresh_no, table_name, has_revenue, has_enriched
