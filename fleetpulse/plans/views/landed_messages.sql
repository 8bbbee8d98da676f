-- uses: streamed_readings
-- The messages as the batch jobs see them once they are landed: all on the same day.
SELECT * REPLACE (DATE '2025-03-14' + CAST(sample_time AS TIME) AS sample_time) FROM streamed_readings
