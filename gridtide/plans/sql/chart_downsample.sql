SELECT region, metric, time, time_bucket(INTERVAL 6 HOUR, time) AS bucket_start, value
FROM {{series_values}}
WHERE metric IN ('wind', 'actual_demand')
WINDOW bucket AS (PARTITION BY region, metric, bucket_start)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY time), row_number() OVER (bucket ORDER BY time DESC),
              row_number() OVER (bucket ORDER BY value, time), row_number() OVER (bucket ORDER BY value DESC, time))
