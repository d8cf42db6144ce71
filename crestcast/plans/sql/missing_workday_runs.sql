-- uses: observations
WITH calendar AS (
    SELECT series_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM observations WHERE obs_date >= DATE '2022-01-01' GROUP BY series_id
), workdays AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS workday_no
    FROM calendar ANTI JOIN holiday_dates ON holiday_date = obs_date
    WHERE isodow(obs_date) <= 5
), missing AS (
    SELECT *, workday_no - row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS run
    FROM workdays ANTI JOIN observations USING (series_id, obs_date)
)
SELECT series_id, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS n_workdays
FROM missing GROUP BY series_id, run
