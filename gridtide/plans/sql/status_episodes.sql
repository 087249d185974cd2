WITH marked AS (
    SELECT *, coalesce(sustainability_status <> lag(sustainability_status) OVER in_order
                       OR time > lag(time) OVER in_order + INTERVAL 15 MINUTE, true) AS starts
    FROM {{measured_series}}
    WINDOW in_order AS (PARTITION BY region ORDER BY time)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY region ORDER BY time) AS episode FROM marked
)
SELECT region, min(time) AS start_time, max(time) AS end_time, sustainability_status, count(*) AS n_intervals,
       avg(renewable_ratio) AS avg_ratio, 0.25 * sum(interconnection) AS net_import_mwh
FROM numbered
WHERE sustainability_status <> 'Balanced'
GROUP BY region, episode, sustainability_status
