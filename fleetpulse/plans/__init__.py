"""End-to-end jobs. Functions in each ``queries`` module take a SparkSession and a data directory."""
