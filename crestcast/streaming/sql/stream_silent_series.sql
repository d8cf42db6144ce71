SELECT series_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY series_id ORDER BY received_at) AS silent_until
FROM (SELECT DISTINCT series_id, received_at FROM peak_reports)
QUALIFY coalesce(silent_until, max(received_at) OVER ()) > received_at + INTERVAL 168 HOUR
