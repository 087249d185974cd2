SELECT region, row_number() OVER (PARTITION BY region ORDER BY time, row_id)::INT AS position, row_id, time,
       stored.wind AS stored_wind, coalesce(numbers.wind, 0) AS served_wind
FROM emissions_history AS stored JOIN {{numeric_history}} AS numbers USING (row_id, region, time)
QUALIFY position <= 10
