SELECT distributor,
    first(distributor) OVER (PARTITION BY folded ORDER BY records DESC, distributor)
        AS usual_spelling,
    records, revenue
FROM (
    SELECT distributor, count(*) AS records, coalesce(sum(revenue), 0)::BIGINT AS revenue,
        translate(
            regexp_replace(distributor, '[\x00-/:-@\[-`{-\x7F]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS folded
    FROM current_rows
    GROUP BY distributor
)
WHERE folded <> ''
QUALIFY distributor <> usual_spelling
