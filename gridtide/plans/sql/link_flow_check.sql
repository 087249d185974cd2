SELECT region, date, count(difference) AS n_checked, count(*) - count(difference) AS n_unchecked,
       count(*) FILTER (difference > 1) AS n_mismatched, max(difference) AS max_difference,
       first(time ORDER BY difference DESC, time) FILTER (difference > 1) AS worst_time
FROM (SELECT *, abs(interconnection - (inter_ewic + inter_grnlk)) AS difference FROM {{finite_series}})
GROUP BY region, date
