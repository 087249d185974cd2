WITH texts AS (
    FROM emissions_history
    UNPIVOT INCLUDE NULLS (text FOR metric IN (actual_demand, interconnection, solar, wind, co2emission))
), numbers AS (
    FROM {{numeric_history}}
    UNPIVOT INCLUDE NULLS (number FOR metric IN (actual_demand, interconnection, solar, wind, co2emission))
)
SELECT region, metric, count(*) FILTER (text IS NULL) AS n_null, count(number) AS n_numeric,
       count(text) FILTER (number IS NULL) AS n_unreadable, count(*) FILTER (number = 0) AS n_zero,
       min(number) AS min_value, max(number) AS max_value
FROM texts JOIN numbers USING (row_id, region, metric)
GROUP BY region, metric
