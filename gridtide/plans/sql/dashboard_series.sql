SELECT region, date,
       list(strftime(time, '%H:%M') ORDER BY time, row_id) AS time,
       list(coalesce(wind, 0) ORDER BY time, row_id) AS wind,
       list(coalesce(solar, 0) ORDER BY time, row_id) AS solar,
       list(coalesce(co2emission, 0) ORDER BY time, row_id) AS co2,
       list(coalesce(renewable_percentage, 0) ORDER BY time, row_id) AS renewable,
       list(coalesce(interconnection, 0) ORDER BY time, row_id) AS interconnection,
       list(coalesce(sustainability, 0) ORDER BY time, row_id) AS sustainability,
       coalesce(arg_max(sustainability, (time, row_id)), 0) AS latest_sustainability
FROM {{scored_history}}
GROUP BY region, date
