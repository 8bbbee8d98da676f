"""Rollups, percentiles, trends and fleet-wide estimates."""
