WITH texts AS (
    SELECT file_id, series_id,
           string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM peak_files
), split AS (
    SELECT file_id, series_id, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_extract_all(unnest(lines), '[^ \t\r\f\v]+') AS fields
    FROM texts
), typed AS (
    SELECT *, string_split(fields[1], '.') AS part,
           CASE WHEN len(fields) <= 2 AND regexp_full_match(fields[1], '\d{1,2}\.\d{1,2}\.\d{4}')
                     AND part[3] <> '0000'
                THEN try_cast(concat_ws('-', part[3], part[2], part[1]) AS DATE) END AS obs_date,
           CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], '\d{1,2}')
                     AND try_cast(fields[2] AS INT) <= 23
                THEN try_cast(fields[2] AS INT) END AS peak_hour
    FROM split
    WHERE len(fields) > 0
)
SELECT file_id, line_no, series_id, obs_date, peak_hour,
       CASE WHEN len(fields) > 2 THEN 'extra_fields' WHEN obs_date IS NULL THEN 'bad_date'
            WHEN peak_hour IS NULL THEN 'bad_hour' ELSE 'ok' END AS status
FROM typed
