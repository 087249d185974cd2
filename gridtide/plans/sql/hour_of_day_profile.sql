SELECT region, hour, count(*) AS n_rows, avg(renewable_ratio) AS avg_ratio, median(renewable_ratio) AS median_ratio,
       avg(import_dependency) AS avg_import_dependency, count(*) FILTER (renewable_ratio IS NULL) AS n_unknown,
       count(*) FILTER (sustainability_status = 'High Carbon Risk') AS n_carbon_risk,
       count(*) FILTER (sustainability_status = 'Green Export') AS n_green_export,
       count(*) FILTER (sustainability_status = 'Balanced') AS n_balanced
FROM {{measured_series}}
GROUP BY region, hour
