-- The true counts that the coverage report estimates.
WITH usable AS (
    SELECT * FROM feed_readings WHERE time IS NOT NULL AND field IS NOT NULL AND isfinite(value)
)
SELECT days.feed, day, count(*) FILTER (date = day) AS n_rows,
       count(DISTINCT region) FILTER (date = day) AS n_regions,
       count(DISTINCT (region, time, field)) FILTER (date = day) AS n_points,
       count(DISTINCT (region, time, field)) AS n_points_30d
FROM (SELECT DISTINCT feed, date AS day FROM usable) AS days
JOIN usable ON usable.feed = days.feed AND date BETWEEN day - 29 AND day
GROUP BY days.feed, day
