SELECT region, time, date, row_number() OVER (PARTITION BY region, date ORDER BY time) AS position,
       wind, solar, actual_demand, interconnection, renewable_ratio
FROM {{dated_hours}}
QUALIFY date = max(date) OVER (PARTITION BY region)
