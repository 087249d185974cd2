-- The usable readings with their metric, which is null for an unknown field.
SELECT * FROM {{usable_readings}} LEFT JOIN {{field_metrics}} USING (feed, field)
