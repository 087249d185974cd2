SELECT region, date, count(time) AS n_rows,
       count(time) FILTER (coalesce(solar, wind, actual_demand, inter_ewic, inter_grnlk, interconnection) IS NULL)
           AS n_empty_hours,
       min(time) AS first_hour, max(time) AS last_hour
FROM {{backfill_days}} LEFT JOIN {{hourly_backfill}} USING (region, date)
GROUP BY region, date
