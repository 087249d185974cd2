SELECT region, date, row_number() OVER (PARTITION BY region, date ORDER BY time, row_id) AS position,
       strftime(time, '%H:%M') AS time_label, coalesce(sustainability, 0) AS sustainability
FROM {{scored_history}}
