-- The rows that have generation, flow and a positive demand.
SELECT * FROM {{finite_series}} WHERE wind + solar + interconnection IS NOT NULL AND actual_demand > 0
