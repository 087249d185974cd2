WITH totals AS (
    SELECT time, count(*) AS n_regions, sum(wind) AS wind, sum(solar) AS solar,
           sum(actual_demand) AS actual_demand, sum(interconnection) AS interconnection
    FROM {{full_intervals}}
    GROUP BY time
)
SELECT *, (wind + solar) / actual_demand AS renewable_ratio, interconnection / actual_demand AS import_dependency,
       CASE WHEN renewable_ratio > 0.6 THEN 'High Renewable' WHEN renewable_ratio > 0.3 THEN 'Medium Renewable'
            ELSE 'Low Renewable' END AS energy_status,
       CASE sign(interconnection) WHEN 1 THEN 'Import' WHEN -1 THEN 'Export' ELSE 'Neutral' END
           AS interconnection_status,
       CASE interconnection_status || ', ' || energy_status
            WHEN 'Import, Low Renewable' THEN 'High Carbon Risk'
            WHEN 'Export, High Renewable' THEN 'Green Export' ELSE 'Balanced' END AS sustainability_status
FROM totals
