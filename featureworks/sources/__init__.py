"""Data sources and sinks: Parquet and text files, scratch storage and the warehouse."""
