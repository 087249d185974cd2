WITH points AS (
    SELECT region, least((wind + solar) / actual_demand * 100, 100) AS share, co2emission AS co2
    FROM {{finite_series}}
    WHERE wind + solar IS NOT NULL AND actual_demand > 0 AND co2emission > 0
)
SELECT region, count(*) AS n_rows,
       CASE WHEN count(DISTINCT share) > 1 THEN regr_slope(co2, share) END AS slope,
       CASE WHEN count(DISTINCT share) > 1 THEN regr_intercept(co2, share) END AS intercept,
       CASE WHEN count(DISTINCT share) > 1 AND count(DISTINCT co2) > 1 THEN corr(co2, share) END AS correlation
FROM points
GROUP BY region
