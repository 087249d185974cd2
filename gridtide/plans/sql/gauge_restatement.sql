WITH history AS {{scored_history}}, parts AS (
    SELECT days.region, days.date AS day, known.date, known.time, known.row_id, known.sustainability,
           0.6 * renewable_percentage - 0.2 * import_pct AS base,
           if(max(co2emission) OVER so_far = 0, 0, co2emission / max(co2emission) OVER so_far) AS norm
    FROM (SELECT DISTINCT region, date FROM history) AS days
    JOIN history AS known ON known.region = days.region AND known.date <= days.date
    WINDOW so_far AS (PARTITION BY days.region, days.date)
), scales AS (
    SELECT *, base - 0.2 * (norm * 100) AS raw, min(raw) OVER so_far AS low, max(raw) OVER so_far AS high
    FROM parts
    WINDOW so_far AS (PARTITION BY region, day)
)
SELECT region, date,
       coalesce(arg_max(if(low = high, 50, (raw - low) / (high - low) * 100), (time, row_id)), 0) AS score_then,
       coalesce(arg_max(sustainability, (time, row_id)), 0) AS score_now,
       CASE WHEN score_then > 70 THEN 'green' WHEN score_then > 40 THEN 'yellow' ELSE 'red' END AS colour_then,
       CASE WHEN score_now > 70 THEN 'green' WHEN score_now > 40 THEN 'yellow' ELSE 'red' END AS colour_now
FROM scales
WHERE date = day
GROUP BY region, date
