SELECT region, date, count(*) AS n_intervals, 0.25 * sum(actual_demand) AS demand_mwh,
       0.25 * sum(wind) AS wind_mwh, 0.25 * sum(solar) AS solar_mwh,
       0.25 * coalesce(sum(interconnection) FILTER (interconnection > 0), 0) AS import_mwh,
       0.25 * coalesce(sum(-interconnection) FILTER (interconnection < 0), 0) AS export_mwh,
       (wind_mwh + solar_mwh) / demand_mwh AS renewable_share, max(actual_demand) AS peak_demand,
       first(time ORDER BY actual_demand DESC, time) AS peak_time
FROM {{full_intervals}}
GROUP BY region, date
