SELECT region, count(*) AS n_rows, max(co2emission) AS max_co2,
       min(sustainability_raw) AS min_raw, max(sustainability_raw) AS max_raw,
       max(time) FILTER (sustainability IS NOT NULL) AS score_time,
       coalesce(arg_max(sustainability, (time, row_id)), 0) AS latest_sustainability,
       CASE WHEN latest_sustainability > 70 THEN 'green' WHEN latest_sustainability > 40 THEN 'yellow'
            ELSE 'red' END AS colour
FROM {{scored_history}}
GROUP BY region
