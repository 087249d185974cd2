WITH days AS (
    SELECT region, date, list(DISTINCT feed) AS feeds,
           count(DISTINCT reading_id) FILTER (feed IN ('co2', 'demand', 'generation', 'interconnection')) AS n
    FROM feed_readings
    GROUP BY region, date
), verdicts AS (
    SELECT *, list_filter(['co2', 'demand', 'generation', 'interconnection'],
                          lambda feed: NOT list_contains(feeds, feed)) AS missing
    FROM days
)
SELECT region, date, coalesce(array_to_string(missing, ','), '') AS missing_feeds,
       len(missing) = 0 AS emissions_ready,
       list_has_all(feeds, ['demand', 'generation', 'interconnection']) AS ratio_ready,
       n AS n_readings, if(emissions_ready, n, 0) AS n_passed
FROM verdicts
