-- The wide series after its whole-day defaults, with every measure and label.
SELECT *, hour(time)::INT AS hour, wind + solar AS renewable_contribution,
       renewable_contribution / nullif(actual_demand, 0) AS renewable_ratio,
       if(renewable_ratio * 100 > 100, 100, renewable_ratio * 100) AS renewable_percentage,
       interconnection / nullif(actual_demand, 0) AS import_dependency,
       CASE WHEN renewable_ratio IS NULL THEN 'Unknown' WHEN renewable_ratio > 0.6 THEN 'High Renewable'
            WHEN renewable_ratio > 0.3 THEN 'Medium Renewable' ELSE 'Low Renewable' END AS energy_status,
       CASE sign(interconnection) WHEN 1 THEN 'Import' WHEN -1 THEN 'Export' WHEN 0 THEN 'Neutral'
            ELSE 'Unknown' END AS interconnection_status,
       CASE interconnection_status || ', ' || energy_status
            WHEN 'Import, Low Renewable' THEN 'High Carbon Risk'
            WHEN 'Export, High Renewable' THEN 'Green Export' ELSE 'Balanced' END AS sustainability_status
FROM {{defaulted_series}}
