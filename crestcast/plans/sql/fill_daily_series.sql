-- uses: observations
WITH calendar AS (
    SELECT series_id, unnest(
        generate_series(DATE '2022-01-01', max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM observations GROUP BY series_id
), seasonal AS (
    SELECT c.*, (o.peak_hour IS NULL)::INT AS is_imputed,
           coalesce(o.peak_hour, round_even(median(o.peak_hour) OVER (
               PARTITION BY c.series_id, isodow(c.obs_date), month(c.obs_date)), 0)) AS filled
    FROM calendar c LEFT JOIN observations o USING (series_id, obs_date)
)
SELECT series_id, obs_date,
       coalesce(filled, round_even(median(filled) OVER whole, 0))::INT AS peak_hour, is_imputed
FROM seasonal
WINDOW whole AS (PARTITION BY series_id)
