WITH raw AS (
    SELECT region, time::DATE AS date,
           0.6 * renewable_percentage - 0.2 * (interconnection / nullif(actual_demand, 0) * 100)
               - 0.2 * (if(max(co2emission) OVER () = 0, 0, co2emission / max(co2emission) OVER ()) * 100) AS raw
    FROM {{numeric_history}}
), scored AS (
    SELECT *, min(raw) OVER () AS low, max(raw) OVER () AS high,
           if(low = high, 50, (raw - low) / (high - low) * 100) AS score
    FROM raw
)
SELECT date, region, count(*) AS n_scored, avg(score) AS avg_score,
       rank() OVER (PARTITION BY date ORDER BY round(avg(score), 6) DESC) AS day_rank,
       count(*) OVER (PARTITION BY date) AS n_regions
FROM scored
WHERE score IS NOT NULL
GROUP BY date, region
