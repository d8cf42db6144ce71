WITH changes AS (
    SELECT *, peak_hour IS DISTINCT FROM lag(peak_hour) OVER (
        PARTITION BY series_id, obs_date ORDER BY received_at, report_id) AS is_change
    FROM (SELECT DISTINCT * FROM peak_reports)
    WHERE obs_date IS NOT NULL AND peak_hour BETWEEN 0 AND 23
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (
        PARTITION BY series_id, obs_date ORDER BY received_at, report_id)::INT AS version_no
    FROM changes
)
SELECT series_id, obs_date, version_no, peak_hour, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (
           PARTITION BY series_id, obs_date ORDER BY version_no) AS valid_to,
       count(*) AS n_reports
FROM numbered GROUP BY series_id, obs_date, version_no, peak_hour
