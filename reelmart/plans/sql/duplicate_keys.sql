SELECT *, count(*) AS occurrences
FROM (
    SELECT 'id' AS key_name, id, NULL AS title, NULL AS date FROM revenue_loads WHERE id IS NOT NULL
    UNION ALL
    SELECT 'title', NULL, title, NULL FROM revenue_loads WHERE title IS NOT NULL
    UNION ALL
    SELECT 'title_date', NULL, title, date
    FROM revenue_loads WHERE title IS NOT NULL AND date IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
