-- uses: fill_daily_series
WITH histories AS (
    -- A pair of series and origin is filled as if it were a series of its own.
    WITH peak_reports AS (
        SELECT * REPLACE ({'id': series_id, 'origin': origin} AS series_id)
        FROM (SELECT *, make_date(2025, unnest(range(1, 8)), 1) AS origin FROM peak_reports)
        WHERE obs_date < origin)
    SELECT series_id.id AS series_id, series_id.origin AS origin_date, obs_date, peak_hour
    FROM ({{fill_daily_series}})
), counted AS (
    SELECT series_id, origin_date, peak_hour, count(*) AS n,
           count(*) FILTER (date_trunc('month', obs_date) + INTERVAL 1 YEAR = origin_date) AS n_year
    FROM histories GROUP BY ALL
), rules AS (
    SELECT 'commonest' AS rule_name, series_id, origin_date, unnest(range(1, 8)) AS weekday,
           first(peak_hour ORDER BY n DESC, peak_hour) AS predicted_hour
    FROM counted GROUP BY series_id, origin_date
    UNION ALL
    SELECT 'last_year', series_id, origin_date, unnest(range(1, 8)),
           first(peak_hour ORDER BY n_year DESC, peak_hour)
    FROM counted WHERE n_year > 0 GROUP BY series_id, origin_date
    UNION ALL
    SELECT 'last_week', series_id, origin_date, isodow(obs_date), arg_max(peak_hour, obs_date)
    FROM histories GROUP BY ALL
)
SELECT r.* EXCLUDE (weekday), obs_date, peak_hour, is_imputed
FROM rules r
JOIN fill_daily_series d ON d.series_id = r.series_id
    AND date_trunc('month', obs_date) = origin_date AND isodow(obs_date) = weekday
