WITH lines AS (
    SELECT * FROM {{export_archive_restore}} JOIN daily_exports USING (export_id, region)
    WHERE starts_with(file_name, 'ratios_')
    QUALIFY row_number() OVER (PARTITION BY region, time ORDER BY written_at DESC, export_id DESC, line_no) = 1
), defaulted AS (
    SELECT region, date, time,
           if(count(solar) OVER day = 0, 0, solar) AS solar,
           if(count(wind) OVER day = 0, 0, wind) AS wind,
           if(count(actual_demand) OVER day = 0, 0, actual_demand) AS actual_demand,
           inter_ewic, inter_grnlk,
           if(count(interconnection) OVER day = 0, 0, interconnection) AS interconnection
    FROM lines
    WINDOW day AS (PARTITION BY region, date)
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
FROM defaulted
