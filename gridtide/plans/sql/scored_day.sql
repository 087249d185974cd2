SELECT row_id, region, time, row_number() OVER (PARTITION BY region ORDER BY time, row_id) AS position,
       actual_demand, interconnection, solar, wind, co2emission, renewable_percentage, sustainability
FROM {{scored_history}}
WHERE date = DATE '2025-04-03'
