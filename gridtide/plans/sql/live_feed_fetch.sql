WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY region, date, feed) AS n_earlier FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY region, date, feed ORDER BY fetched_at DESC, response_id DESC) = 1
), requests AS (
    SELECT * FROM {{backfill_days}}, feed_catalog
)
SELECT region, date, feed, chart_type, areas, strftime(date, '%d-%b-%Y') AS day_label, status,
       if(status IS NULL, 'timeout: no answer within 10 s', NULL) AS error,
       if(status IS NULL, NULL, sha256(coalesce(body, ''))) AS body_sha256,
       coalesce(n_earlier, 0) + 1 AS n_responses
FROM requests LEFT JOIN newest USING (region, date, feed)
