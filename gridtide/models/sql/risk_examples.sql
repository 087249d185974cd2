-- The rows of the carbon risk forecast, without the probability.
SELECT region, time, interconnection > 0 AND (wind + solar) / actual_demand <= 0.3 AS is_risk
FROM {{complete_rows}}
SEMI JOIN (SELECT region, time + INTERVAL 2 HOUR AS time FROM {{complete_rows}}) USING (region, time)
WHERE time >= TIMESTAMP '2025-04-03 00:00:00'
