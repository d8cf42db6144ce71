WITH windows AS (
    SELECT *, received_at::DATE - unnest(range(7))::INT AS window_start,
           coalesce(obs_date IS NOT NULL AND peak_hour BETWEEN 0 AND 23, false) AS is_valid
    FROM peak_reports
)
SELECT sender_id, window_start, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND received_at::DATE - obs_date > 7) AS n_late
FROM windows GROUP BY ALL
