WITH parts AS (
    SELECT region, date, time, renewable_percentage,
           interconnection / nullif(actual_demand, 0) * 100 AS import_pct,
           if(max(co2emission) OVER history = 0, 0, co2emission / max(co2emission) OVER history) AS co2_norm
    FROM {{emissions_load}}
    WINDOW history AS (PARTITION BY region)
), raw AS (
    SELECT *, 0.6 * renewable_percentage - 0.2 * import_pct - 0.2 * (co2_norm * 100) AS sustainability_raw
    FROM parts
), scales AS (
    SELECT region, min(sustainability_raw) AS low, max(sustainability_raw) AS high FROM raw GROUP BY region
)
SELECT raw.*, if(low = high, 50, (sustainability_raw - low) / (high - low) * 100) AS sustainability
FROM raw JOIN scales USING (region)
