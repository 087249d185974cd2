SELECT region, coalesce(arg_max(sustainability, (time, row_id)), 0) AS latest_sustainability
FROM {{scored_history}}
GROUP BY region
