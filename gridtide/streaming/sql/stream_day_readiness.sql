WITH arrivals AS (
    SELECT region, date, feed, count(*) AS n_attempts, min(fetched_at) FILTER (outcome = 'ok') AS arrival,
           feed IN ('demand', 'generation', 'interconnection') AS for_ratios,
           for_ratios OR feed = 'co2' AS for_emissions
    FROM {{judged_responses}}
    GROUP BY region, date, feed
), days AS (
    SELECT region, date, sum(n_attempts)::BIGINT AS n_attempts,
           if(count(arrival) FILTER (for_ratios) = 3, max(arrival) FILTER (for_ratios), NULL) AS ratio_ready_at,
           if(count(arrival) FILTER (for_emissions) = 4, max(arrival) FILTER (for_emissions), NULL)
               AS emissions_ready_at,
           coalesce(list(feed) FILTER (arrival IS NOT NULL), []) AS arrived
    FROM arrivals
    GROUP BY region, date
)
SELECT * EXCLUDE (arrived),
       coalesce(array_to_string(list_filter(['co2', 'demand', 'generation', 'interconnection'],
                                            lambda feed: NOT list_contains(arrived, feed)), ','), '') AS waiting_for
FROM days
