WITH stored AS (
    SELECT region, time::DATE AS date, time, row_id, actual_demand, interconnection, solar, wind, co2emission,
           renewable_percentage
    FROM {{numeric_history}}
), loaded AS {{emissions_load}}
SELECT *, 'kept' AS origin FROM stored ANTI JOIN loaded USING (region, date)
UNION ALL
SELECT region, date, time, NULL, actual_demand, interconnection, solar, wind, co2emission, renewable_percentage,
       if(EXISTS (FROM stored WHERE region = loaded.region AND date = loaded.date), 'replaced', 'inserted')
FROM loaded
