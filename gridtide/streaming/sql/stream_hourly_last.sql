WITH hours AS (
    SELECT region, date_trunc('hour', time) AS hour_start,
           arg_max(value, (time, fetched_at, reading_id)) FILTER (metric = 'wind') AS wind,
           arg_max(value, (time, fetched_at, reading_id)) FILTER (metric = 'solar') AS solar,
           arg_max(value, (time, fetched_at, reading_id)) FILTER (metric = 'actual_demand') AS actual_demand,
           arg_max(value, (time, fetched_at, reading_id)) FILTER (metric = 'interconnection') AS interconnection
    FROM {{named_readings}}
    WHERE metric IN ('wind', 'solar', 'actual_demand', 'interconnection')
    GROUP BY region, hour_start
)
SELECT * RENAME (hour_start AS time), (wind + solar) / nullif(actual_demand, 0) AS renewable_ratio FROM hours
