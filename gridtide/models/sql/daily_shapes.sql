-- The shapes of demand that are clustered.
WITH hours AS (
    SELECT region, date, hour(time) AS hour, median(actual_demand) AS demand
    FROM {{finite_series}}
    WHERE actual_demand > 0
    GROUP BY region, date, hour
), days AS (
    SELECT region, date, list(demand ORDER BY hour) AS demands, avg(demand) AS mean FROM hours GROUP BY region, date
)
SELECT region, date, list_transform(demands, lambda demand: demand / mean) AS shape FROM days WHERE len(demands) = 24
