"""Data ingestion: reading, validating, publishing and archiving records."""
