"""Alert generation, reporting and tuning."""
