-- The wide series with its calendar day, and null for NaN and infinity.
SELECT region, time,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (region, time))) THEN COLUMNS(* EXCLUDE (region, time)) END,
       time::DATE AS date
FROM grid_series
