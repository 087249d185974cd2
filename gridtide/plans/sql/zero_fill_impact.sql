WITH observed AS (
    SELECT region, date, time, co2emission AS co2, (wind + solar) / nullif(actual_demand, 0) * 100 AS uncapped,
           if(uncapped > 100, 100, uncapped) AS share
    FROM {{finite_series}}
)
SELECT region, date, count(*) AS n_rows, count(*) - count(share) AS n_share_gaps, avg(share) AS share_observed,
       avg(coalesce(renewable_percentage, 0)) AS share_filled, count(*) - count(co2) AS n_co2_gaps,
       avg(co2) AS co2_observed, avg(coalesce(co2, 0)) AS co2_filled
FROM observed JOIN {{series_measures}} USING (region, time)
GROUP BY region, date
