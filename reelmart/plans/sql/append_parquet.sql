SELECT * FROM revenue_loads
UNION ALL BY NAME
SELECT * FROM revenue_corrections
