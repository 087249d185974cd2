-- The rows of the CO2 model, without the estimate.
SELECT region, time,
       if(co2emission > 0, if(time < TIMESTAMP '2025-04-03 00:00:00', 'train', 'test'), 'gap') AS split,
       if(split = 'gap', NULL, co2emission) AS co2emission
FROM {{complete_rows}}
QUALIFY count(*) FILTER (split = 'train') OVER (PARTITION BY region) >= 96
