WITH newest AS (
    SELECT * FROM {{finite_series}} QUALIFY row_number() OVER (PARTITION BY region ORDER BY time DESC) <= 50
)
SELECT region, time, row_number() OVER (PARTITION BY region ORDER BY time)::INT AS position,
       wind, solar, actual_demand, interconnection, (wind + solar) / nullif(actual_demand, 0) AS renewable_ratio
FROM newest
