WITH texts AS (
    SELECT export_id, series_id, string_split(content, chr(10)) AS lines FROM forecast_files
), split AS (
    SELECT export_id, series_id, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM texts
), typed AS (
    SELECT *, string_split(line, ',') AS fields,
           CASE WHEN len(fields) = 2 AND regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}')
                     AND fields[1] NOT LIKE '0000%'
                THEN try_cast(fields[1] AS DATE) END AS forecast_date,
           CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], '\d{1,2}(\.0)?')
                     AND try_cast(fields[2] AS DOUBLE) <= 23
                THEN try_cast(fields[2] AS INT) END AS predicted_hour
    FROM split
    WHERE line NOT IN ('', 'date,predicted_hour')
)
SELECT export_id, line_no, series_id, forecast_date, predicted_hour,
       CASE WHEN len(fields) <> 2 THEN 'bad_fields' WHEN forecast_date IS NULL THEN 'bad_date'
            WHEN predicted_hour IS NULL THEN 'bad_hour' ELSE 'ok' END AS status
FROM typed
