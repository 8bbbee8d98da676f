SELECT 30 AS size_seconds, 10 AS slide_seconds
