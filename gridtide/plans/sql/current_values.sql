-- The current records that have a time, a field and a value.
SELECT * FROM {{current_records}} WHERE time IS NOT NULL AND field IS NOT NULL AND value IS NOT NULL
