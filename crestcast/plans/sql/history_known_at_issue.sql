SELECT model_name, i.series_id, issued_at, count(DISTINCT obs_date) AS n_known_days,
       max(obs_date) AS last_known_date,
       arg_max(peak_hour, (obs_date, received_at, report_id)) AS last_known_hour
FROM (SELECT DISTINCT model_name, series_id, issued_at FROM saved_forecasts) i
LEFT JOIN (SELECT * FROM peak_reports WHERE obs_date IS NOT NULL AND peak_hour BETWEEN 0 AND 23) r
    ON r.series_id = i.series_id AND received_at <= issued_at
GROUP BY ALL
