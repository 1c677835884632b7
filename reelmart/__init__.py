"""A box-office data warehouse on Spark: ingestion, enrichment, a star schema and reporting."""
