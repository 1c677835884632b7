SELECT *, rows_before - rows_after AS removed
FROM (
    SELECT 'revenue_loads' AS table_name, count(*) AS rows_before,
        count(DISTINCT [date, title]) AS rows_after
    FROM revenue_loads
    UNION ALL
    SELECT 'revenue_corrections', count(*), count(DISTINCT [date, title]) FROM revenue_corrections
    UNION ALL
    SELECT 'metadata_loads', count(*), count(DISTINCT [title]) FROM metadata_loads
)
