-- The rows of the demand forecast, without the prediction.
SELECT now.region, now.time, now.actual_demand, past.actual_demand AS naive_demand
FROM {{finite_series}} AS now
JOIN {{finite_series}} AS past ON past.region = now.region AND past.time = now.time - INTERVAL 24 HOUR
WHERE now.actual_demand > 0 AND past.actual_demand > 0 AND now.time >= TIMESTAMP '2025-04-03 00:00:00'
