SELECT * FROM revenue_loads WHERE title = 'Untitled Preview'
