WITH saved AS (
    SELECT * FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY region, date, feed ORDER BY fetched_at DESC, response_id DESC) = 1
), requests AS (
    SELECT * FROM {{backfill_days}}, feed_catalog
)
SELECT region, date, feed, chart_type, areas, strftime(date, '%d-%b-%Y') AS day_label, status,
       if(response_id IS NULL, 'not_found', error) AS error, sha256(body) AS body_sha256
FROM requests LEFT JOIN saved USING (region, date, feed)
