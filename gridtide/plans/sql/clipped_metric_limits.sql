WITH RECURSIVE passes(region, metric, n_values, n_rounds, kept) AS (
    SELECT region, metric, count(*), 0, list(value)
    FROM {{series_values}}
    WHERE metric IN ('actual_demand', 'co2emission')
    GROUP BY region, metric
    UNION ALL
    SELECT region, metric, n_values, n_rounds + 1, remaining
    FROM (SELECT *, list_filter(kept, lambda value: abs(value - mean) <= reach) AS remaining
          FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) AS reach FROM passes))
    WHERE len(remaining) < len(kept) AND list_min(kept) < list_max(kept)
)
SELECT region, metric, n_values, n_rounds, n_values - len(kept) AS n_discarded, list_avg(kept) AS mean,
       list_stddev_pop(kept) AS stddev, list_min(kept) AS min_kept, list_max(kept) AS max_kept
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY region, metric)
