SELECT region, max(co2emission) AS max_co2, min(sustainability_raw) AS min_raw, max(sustainability_raw) AS max_raw
FROM {{scored_history}}
GROUP BY region
