-- uses: ingest_peak_files
WITH kept AS (
    SELECT l.*, coalesce(f.start_date, DATE '2021-01-01') AS first_day
    FROM ingest_peak_files l JOIN peak_files f USING (file_id)
    WHERE l.obs_date >= first_day
), calendar AS (
    SELECT file_id, series_id,
           unnest(generate_series(min(first_day), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM kept GROUP BY file_id, series_id
), seasonal AS (
    SELECT c.*, (k.peak_hour IS NULL)::INT AS is_imputed,
           coalesce(k.peak_hour, round_even(median(k.peak_hour) OVER (
               PARTITION BY c.file_id, isodow(c.obs_date), month(c.obs_date)), 0)) AS filled
    FROM calendar c LEFT JOIN kept k USING (file_id, obs_date)
)
SELECT file_id, series_id, obs_date,
       coalesce(filled, round_even(median(filled) OVER whole, 0))::INT AS peak_hour, is_imputed
FROM seasonal
WINDOW whole AS (PARTITION BY file_id)
