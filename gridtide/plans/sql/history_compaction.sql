SELECT region, time, time::DATE AS date, row_id, actual_demand, interconnection, solar, wind, co2emission,
       renewable_percentage, loaded_at, count(*) OVER (PARTITION BY region, time) - 1 AS n_dropped
FROM {{numeric_history}}
QUALIFY row_number() OVER (PARTITION BY region, time ORDER BY loaded_at, row_id) = 1
