WITH hourly AS (
    SELECT user_id, ts::DATE AS obs_date, hour(ts)::INT AS peak_hour,
           sum(value::VARCHAR::DECIMAL(18, 2)) AS total
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND abs(value) <= 1e15
    GROUP BY ALL
)
SELECT user_id, obs_date, peak_hour, total::DOUBLE AS peak_load,
       (count(*) OVER same_day)::INT AS n_hours
FROM hourly
WINDOW same_day AS (PARTITION BY user_id, obs_date)
QUALIFY row_number() OVER (same_day ORDER BY total DESC, peak_hour) = 1
