SELECT region, time, coalesce(wind, 0) AS wind, coalesce(solar, 0) AS solar,
       coalesce(actual_demand, 0) AS actual_demand, coalesce(interconnection, 0) AS interconnection,
       coalesce(co2emission, 0) AS co2emission, date,
       coalesce(renewable_contribution, 0) AS renewable_contribution,
       coalesce(renewable_percentage, 0) AS renewable_percentage, interconnection_status
FROM {{measured_series}}
