-- The hourly history with the date of each well-formed label, and null for NaN and infinity.
SELECT region, try_strptime(day_label, '%d-%b-%Y')::DATE AS date, time,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (region, day_label, time)))
            THEN COLUMNS(* EXCLUDE (region, day_label, time)) END
FROM hourly_history
WHERE strftime(try_strptime(day_label, '%d-%b-%Y'), '%d-%b-%Y') = day_label
