-- The six metrics of the ratio table: means of the current records, with whole-day defaults.
WITH complete AS (
    SELECT * FROM {{current_records}}
    WHERE feed IN ('generation', 'demand', 'interconnection')
    QUALIFY count(DISTINCT feed) OVER (PARTITION BY region, date) = 3
), wide AS (
    SELECT region, date, time,
           avg(value) FILTER (metric = 'solar') AS solar,
           avg(value) FILTER (metric = 'wind') AS wind,
           avg(value) FILTER (metric = 'actual_demand') AS actual_demand,
           avg(value) FILTER (metric = 'inter_ewic') AS inter_ewic,
           avg(value) FILTER (metric = 'inter_grnlk') AS inter_grnlk,
           avg(value) FILTER (metric = 'interconnection') AS interconnection
    FROM complete
    WHERE time IS NOT NULL AND field IS NOT NULL AND value IS NOT NULL
    GROUP BY region, date, time
)
SELECT * REPLACE (
           if(count(solar) OVER day = 0, 0, solar) AS solar,
           if(count(wind) OVER day = 0, 0, wind) AS wind,
           if(count(actual_demand) OVER day = 0, 0, actual_demand) AS actual_demand,
           if(count(interconnection) OVER day = 0, 0, interconnection) AS interconnection)
FROM wide
WINDOW day AS (PARTITION BY region, date)
