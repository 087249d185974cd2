-- The readings with a time, a field and a finite value, each once.
SELECT DISTINCT * FROM feed_readings WHERE time IS NOT NULL AND field IS NOT NULL AND isfinite(value)
