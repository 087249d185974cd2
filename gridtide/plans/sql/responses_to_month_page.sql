WITH hours AS (
    SELECT * FROM {{hourly_backfill}}
), regions AS (
    SELECT region, max(date) AS date, count(DISTINCT date) AS n_available_days,
           max(date) - min(date) + 1 - count(DISTINCT date) AS n_missing_days
    FROM hours
    GROUP BY region
)
SELECT hours.*, row_number() OVER (ORDER BY time, region) AS position, n_available_days, n_missing_days,
       avg(renewable_ratio) OVER (PARTITION BY region) AS avg_ratio
FROM hours JOIN regions USING (region, date)
