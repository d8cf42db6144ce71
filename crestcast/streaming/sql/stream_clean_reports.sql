SELECT DISTINCT *,
       CASE WHEN obs_date IS NULL THEN 'no_date' WHEN peak_hour IS NULL THEN 'no_hour'
            WHEN peak_hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' ELSE 'ok' END AS status
FROM peak_reports
