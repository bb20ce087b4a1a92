"""Public posts: fail-fast ingestion and PII scanning."""
