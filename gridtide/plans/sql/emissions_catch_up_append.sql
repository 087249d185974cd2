SELECT *
FROM {{emissions_load}} ANTI JOIN (SELECT region, time::DATE AS date FROM emissions_history) USING (region, date)
