-- The emissions history with its text read as numbers.
WITH cast_text AS (
    SELECT row_id, region, time, loaded_at,
           CASE WHEN regexp_full_match(COLUMNS('^(actual_demand|interconnection|solar|wind|co2emission)$'),
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(COLUMNS('^(actual_demand|interconnection|solar|wind|co2emission)$') AS DOUBLE) END,
           renewable_percentage
    FROM emissions_history
)
SELECT row_id, region, time,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, region, time, loaded_at)))
            THEN COLUMNS(* EXCLUDE (row_id, region, time, loaded_at)) END,
       loaded_at
FROM cast_text
