-- Every known region on each of the 30 days of the backfill.
SELECT region, unnest(generate_series(DATE '2025-03-11', DATE '2025-04-09', INTERVAL 1 DAY))::DATE AS date
FROM (SELECT DISTINCT region FROM feed_responses)
