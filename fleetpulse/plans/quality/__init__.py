"""Data quality checks and repairs for missing, late, duplicate and stuck readings."""
