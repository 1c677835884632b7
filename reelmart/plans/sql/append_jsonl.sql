SELECT * FROM metadata_loads
