SELECT * FROM (VALUES (45, 20), (60, 60), (300, 60)) AS settings(size_seconds, slide_seconds)
