-- All values behind each estimated duration curve, in ascending order.
WITH measures AS (
    SELECT region, actual_demand, (wind + solar) / actual_demand AS renewable_ratio,
           interconnection / actual_demand AS import_dependency
    FROM {{finite_series}}
    WHERE actual_demand > 0
)
SELECT if(region IS NULL, 'all', 'region') AS scope, coalesce(region, '') AS region_or_blank, measure,
       list(value ORDER BY value) AS sorted_values
FROM measures UNPIVOT (value FOR measure IN (actual_demand, renewable_ratio, import_dependency))
GROUP BY measure, ROLLUP (region)
