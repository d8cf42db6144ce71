-- uses: ingest_peak_files
WITH ok AS (
    SELECT *, lag(obs_date) OVER (PARTITION BY file_id ORDER BY line_no) AS previous
    FROM ingest_peak_files WHERE status = 'ok'
)
SELECT f.file_id, f.series_id, count(obs_date) AS n_ok,
       (SELECT count(*) FROM ingest_peak_files l
        WHERE l.file_id = f.file_id AND l.status <> 'ok') AS n_bad,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       n_ok - count(DISTINCT obs_date) AS n_repeats,
       count(*) FILTER (obs_date < previous) AS n_backsteps,
       coalesce(date_diff('month', first_date, last_date) + 1, 0)
           - count(DISTINCT date_trunc('month', obs_date)) AS n_missing_months,
       row_number() OVER (PARTITION BY f.series_id, file_name
                          ORDER BY delivered_at DESC, f.file_id DESC) > 1 AS is_superseded
FROM peak_files f LEFT JOIN ok USING (file_id)
GROUP BY f.file_id, f.series_id, file_name, delivered_at
