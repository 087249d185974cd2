WITH files AS (
    SELECT export_id, region, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM daily_exports
), numbered AS (
    SELECT export_id, region, string_split(lines[1], ',') AS header,
           string_split(unnest(lines), ',') AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files
), typed AS (
    SELECT *, cells[list_position(header, 'time')] AS time_text,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time,
           list_transform(cells, lambda cell:
               CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(try_cast(cell AS DOUBLE))
                    THEN try_cast(cell AS DOUBLE) END) AS numbers
    FROM numbered
    WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT export_id, line_no, region, time::DATE AS date, time,
       numbers[list_position(header, 'wind')] AS wind,
       numbers[list_position(header, 'solar')] AS solar,
       numbers[list_position(header, 'actual_demand')] AS actual_demand,
       numbers[list_position(header, 'INTER_EWIC')] AS inter_ewic,
       numbers[list_position(header, 'INTER_GRNLK')] AS inter_grnlk,
       numbers[coalesce(list_position(header, 'INTER_NET_ROI'), list_position(header, 'interconnection'))]
           AS interconnection,
       numbers[list_position(header, 'co2emission')] AS co2emission
FROM typed
WHERE strftime(time, '%Y-%m-%d %H:%M:%S') = time_text
