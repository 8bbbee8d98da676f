"""Data sources and sinks: tables, CSV files, topics and shared scratch storage."""
