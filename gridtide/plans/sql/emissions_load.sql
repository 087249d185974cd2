WITH complete AS (
    SELECT * FROM {{current_records}}
    WHERE feed IN ('generation', 'demand', 'interconnection', 'co2')
    QUALIFY count(DISTINCT feed) OVER (PARTITION BY region, date) = 4
), wide AS (
    SELECT region, date, time,
           arg_min(value, seq) FILTER (metric = 'actual_demand') AS actual_demand,
           arg_min(value, seq) FILTER (metric = 'interconnection') AS interconnection,
           arg_min(value, seq) FILTER (metric = 'solar') AS solar,
           arg_min(value, seq) FILTER (metric = 'wind') AS wind,
           arg_min(value, seq) FILTER (metric = 'co2emission') AS co2emission
    FROM complete
    WHERE time IS NOT NULL AND field IS NOT NULL AND value IS NOT NULL
    GROUP BY region, date, time
), defaulted AS (
    SELECT region, date, time,
           if(count(COLUMNS(* EXCLUDE (region, date, time))) OVER (PARTITION BY region, date) = 0,
              0, COLUMNS(* EXCLUDE (region, date, time)))
    FROM wide
)
SELECT region, date, time,
       coalesce(COLUMNS(* EXCLUDE (region, date, time)), 0),
       coalesce(wind + solar, 0) AS renewable_contribution,
       least(coalesce((wind + solar) / nullif(actual_demand, 0) * 100, 0), 100) AS renewable_percentage,
       CASE sign(interconnection) WHEN 1 THEN 'Import' WHEN -1 THEN 'Export' WHEN 0 THEN 'Neutral'
            ELSE 'Unknown' END AS interconnection_status
FROM defaulted
