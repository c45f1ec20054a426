"""Data sources: Parquet tables, message topics and their JSON payloads."""
