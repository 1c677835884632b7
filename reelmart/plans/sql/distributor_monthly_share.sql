SELECT *,
    100.0 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year, month), 0) AS share_pct
FROM (
    SELECT year(date)::INT AS year, month(date)::INT AS month, distributor,
        coalesce(sum(revenue), 0)::BIGINT AS revenue,
        count(DISTINCT coalesce(title, 'None')) AS movies
    FROM current_days
    WHERE date IS NOT NULL AND distributor IS NOT NULL
    GROUP BY ALL
)
