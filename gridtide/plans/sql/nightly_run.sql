WITH jobs(job, needs) AS (
    VALUES ('emissions', ['co2', 'demand', 'generation', 'interconnection']),
           ('ratios', ['demand', 'generation', 'interconnection'])
), regions AS (
    SELECT region, coalesce(list(feed) FILTER (outcome = 'ok' AND date = DATE '2025-04-09'), []) AS arrived
    FROM {{judged_responses}}
    GROUP BY region
), stored AS (
    SELECT job, region, count(*) AS n_rows
    FROM (SELECT 'emissions' AS job, region, date FROM {{emissions_load}}
          UNION ALL SELECT 'ratios', region, date FROM {{ratio_load}})
    WHERE date = DATE '2025-04-09'
    GROUP BY job, region
), verdicts AS (
    SELECT job, region, list_filter(needs, lambda feed: NOT list_contains(arrived, feed)) AS missing
    FROM jobs, regions
)
SELECT job, region, DATE '2025-04-09' AS date, if(len(missing) = 0, 'loaded', 'skipped') AS outcome,
       coalesce(array_to_string(missing, ','), '') AS missing_feeds, coalesce(n_rows, 0) AS n_rows
FROM verdicts LEFT JOIN stored USING (job, region)
