WITH file_side AS (
    SELECT region, time, [actual_demand, interconnection, solar, wind, co2emission] AS in_file
    FROM {{export_archive_restore}} JOIN daily_exports USING (export_id, region)
    WHERE starts_with(file_name, 'emissions_')
    QUALIFY row_number() OVER (PARTITION BY region, time ORDER BY written_at DESC, export_id DESC, line_no DESC) = 1
), store_side AS (
    SELECT region, time, [actual_demand, interconnection, solar, wind, co2emission] AS in_store
    FROM {{numeric_history}}
    QUALIFY row_number() OVER (PARTITION BY region, time ORDER BY loaded_at DESC, row_id DESC) = 1
), compared AS (
    SELECT region, time::DATE AS date,
           CASE WHEN in_store IS NULL THEN 'file'
                WHEN in_file IS NULL THEN 'store'
                WHEN len(list_filter(range(1, 6), lambda i: abs(in_file[i] - in_store[i]) < 0.005
                                                            OR in_file[i] IS NULL AND in_store[i] IS NULL)) = 5
                THEN 'equal'
                ELSE 'different'
           END AS verdict
    FROM file_side FULL JOIN store_side USING (region, time)
)
SELECT region, date, count(*) FILTER (verdict = 'equal') AS n_equal,
       count(*) FILTER (verdict = 'different') AS n_different, count(*) FILTER (verdict = 'file') AS n_file_only,
       count(*) FILTER (verdict = 'store') AS n_store_only
FROM compared
GROUP BY region, date
