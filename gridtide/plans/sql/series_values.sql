-- One row per finite value of the five main metrics.
SELECT region, metric, time, value
FROM {{finite_series}} UNPIVOT (value FOR metric IN (wind, solar, actual_demand, interconnection, co2emission))
