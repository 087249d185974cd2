WITH hours AS (
    SELECT region, date, date_trunc('hour', time) AS hour_start,
           arg_max(COLUMNS(* EXCLUDE (region, date, time)), time)
    FROM {{mean_series}}
    WHERE date BETWEEN DATE '2025-03-11' AND DATE '2025-04-09'
    GROUP BY region, date, hour_start
), spans AS (
    SELECT region, date, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS time
    FROM hours
    GROUP BY region, date
), dense AS (
    SELECT * FROM spans LEFT JOIN (SELECT * RENAME (hour_start AS time) FROM hours) USING (region, date, time)
)
SELECT *, hour(time)::INT AS hour,
       (wind + solar) / nullif(actual_demand, 0) AS renewable_ratio,
       CASE WHEN renewable_ratio IS NULL THEN 'Unknown' WHEN renewable_ratio > 0.6 THEN 'High Renewable'
            WHEN renewable_ratio > 0.3 THEN 'Medium Renewable' ELSE 'Low Renewable' END AS energy_status,
       CASE sign(interconnection) WHEN 1 THEN 'Import' WHEN -1 THEN 'Export' WHEN 0 THEN 'Neutral'
            ELSE 'Unknown' END AS interconnection_status,
       interconnection / nullif(actual_demand, 0) AS import_dependency,
       CASE interconnection_status || ', ' || energy_status
            WHEN 'Import, Low Renewable' THEN 'High Carbon Risk'
            WHEN 'Export, High Renewable' THEN 'Green Export' ELSE 'Balanced' END AS sustainability_status
FROM dense
