WITH spans AS (
    SELECT region, metric, time AS start, value, lead(time) OVER in_order AS stop, lead(value) OVER in_order AS next
    FROM {{series_values}}
    WINDOW in_order AS (PARTITION BY region, metric ORDER BY time)
), repairs AS (
    SELECT series.region, series.time,
           map_from_entries(list((metric, value + (next - value) * (epoch_us(series.time) - epoch_us(start))
                                                                 / (epoch_us(stop) - epoch_us(start))))) AS line
    FROM (SELECT region, time, unnest(['wind', 'solar', 'actual_demand', 'interconnection', 'co2emission']) AS name
          FROM grid_series) AS series
    ASOF JOIN spans ON series.region = spans.region AND name = metric AND series.time > start
    WHERE series.time < stop AND stop <= start + INTERVAL 2 HOUR
    GROUP BY series.region, series.time
)
SELECT region, time, coalesce(wind, line['wind']) AS wind, coalesce(solar, line['solar']) AS solar,
       coalesce(actual_demand, line['actual_demand']) AS actual_demand,
       coalesce(interconnection, line['interconnection']) AS interconnection,
       coalesce(co2emission, line['co2emission']) AS co2emission, coalesce(cardinality(line), 0)::INT AS n_filled
FROM {{finite_series}} LEFT JOIN repairs USING (region, time)
