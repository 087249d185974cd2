WITH days AS (
    SELECT region, unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM emissions_history
    GROUP BY region
), last_scores AS (
    SELECT * FROM {{scored_history}}
    WHERE sustainability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, date ORDER BY time DESC, row_id DESC) = 1
)
SELECT region, date, coalesce(sustainability, 0) AS score, time AS score_time,
       CASE WHEN score > 70 THEN 'green' WHEN score > 40 THEN 'yellow' ELSE 'red' END AS colour,
       100 - score AS remainder, round(score::VARCHAR::DECIMAL(38, 30), 1)::DECIMAL(4, 1) || '%' AS label
FROM days LEFT JOIN last_scores USING (region, date)
