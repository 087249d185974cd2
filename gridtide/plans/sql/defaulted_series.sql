-- The wide series with 0 for each power metric that is absent all day.
SELECT * REPLACE (
           if(count(wind) OVER day = 0, 0, wind) AS wind,
           if(count(solar) OVER day = 0, 0, solar) AS solar,
           if(count(actual_demand) OVER day = 0, 0, actual_demand) AS actual_demand,
           if(count(interconnection) OVER day = 0, 0, interconnection) AS interconnection),
       (count(wind) OVER day = 0)::INT + (count(solar) OVER day = 0)::INT
           + (count(actual_demand) OVER day = 0)::INT + (count(interconnection) OVER day = 0)::INT AS n_defaulted
FROM {{finite_series}}
WINDOW day AS (PARTITION BY region, date)
