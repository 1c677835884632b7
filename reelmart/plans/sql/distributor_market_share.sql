SELECT *, 100.0 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share_pct
FROM (
    SELECT (row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, distributor))::INT AS rank,
        distributor, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM current_rows
    WHERE distributor IS NOT NULL
    GROUP BY distributor
    QUALIFY rank <= 8
)
