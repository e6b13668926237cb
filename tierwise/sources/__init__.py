"""Data I/O: schemas, column mappings, CSV ingestion and table storage."""
