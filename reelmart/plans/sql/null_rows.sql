SELECT * FROM revenue_loads WHERE date IS NULL
