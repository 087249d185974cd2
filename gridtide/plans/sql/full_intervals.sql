-- The rows on a clock quarter-hour that have generation, flow and a positive demand.
SELECT *
FROM {{finite_series}}
WHERE epoch_us(time) % 900000000 = 0 AND wind + solar + interconnection IS NOT NULL AND actual_demand > 0
