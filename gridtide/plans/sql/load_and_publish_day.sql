WITH stored AS (
    SELECT * FROM {{numeric_history}} UNION ALL BY NAME SELECT * FROM {{emissions_catch_up_append}}
), raw AS (
    SELECT *, row_number() OVER (ORDER BY time, row_id NULLS LAST, date) AS turn,
           0.6 * renewable_percentage - 0.2 * (interconnection / nullif(actual_demand, 0) * 100)
               - 0.2 * (if(max(co2emission) OVER history = 0, 0, co2emission / max(co2emission) OVER history) * 100)
               AS raw_score
    FROM stored
    WINDOW history AS (PARTITION BY region)
), scales AS (
    SELECT region, min(raw_score) AS low, max(raw_score) AS high FROM raw GROUP BY region
), series AS (
    SELECT region,
           list(strftime(time, '%H:%M') ORDER BY turn) AS time,
           list(coalesce(wind, 0) ORDER BY turn) AS wind,
           list(coalesce(solar, 0) ORDER BY turn) AS solar,
           list(coalesce(co2emission, 0) ORDER BY turn) AS co2,
           list(coalesce(renewable_percentage, 0) ORDER BY turn) AS renewable,
           list(coalesce(interconnection, 0) ORDER BY turn) AS interconnection,
           list(coalesce(score, 0) ORDER BY turn) AS sustainability,
           arg_max(score, turn) AS latest
    FROM (SELECT *, if(low = high, 50, (raw_score - low) / (high - low) * 100) AS score FROM raw JOIN scales USING (region))
    WHERE time::DATE = DATE '2025-04-09'
    GROUP BY region
)
SELECT region, DATE '2025-04-09' AS date,
       coalesce(COLUMNS('^(time|wind|solar|co2|renewable|interconnection|sustainability)$'), []),
       coalesce(latest, 0) AS latest_sustainability
FROM scales LEFT JOIN series USING (region)
