WITH newest AS (
    SELECT * FROM {{named_readings}}
    WHERE metric IN ('wind', 'solar', 'actual_demand', 'interconnection')
    QUALIFY row_number() OVER (PARTITION BY region, time, metric ORDER BY fetched_at DESC, reading_id DESC) = 1
), matched AS (
    SELECT region, time, sum(value) FILTER (metric IN ('wind', 'solar')) AS generation,
           max(value) FILTER (metric = 'actual_demand') AS demand,
           max(value) FILTER (metric = 'interconnection') AS flow, max(fetched_at) AS known_at
    FROM newest
    GROUP BY region, time
    HAVING count(*) = 4
)
SELECT region, time, generation / demand AS renewable_ratio, flow / demand AS import_dependency, known_at
FROM matched
WHERE demand <> 0 AND flow > 0 AND renewable_ratio <= 0.3
