SELECT region, field, time, value, fetched_at,
       (epoch_us(max(time) OVER (PARTITION BY region)) - epoch_us(time)) // 1000000 AS lag_seconds
FROM {{usable_readings}}
QUALIFY row_number() OVER (PARTITION BY region, field ORDER BY time DESC, fetched_at DESC, reading_id DESC) = 1
