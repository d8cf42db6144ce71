-- uses: observations, file_observations
SELECT series_id, obs_date, coalesce(o.peak_hour, f.peak_hour) AS peak_hour,
       o.peak_hour AS feed_hour, f.peak_hour AS file_hour,
       CASE WHEN file_hour IS NULL THEN 'feed_only' WHEN feed_hour IS NULL THEN 'file_only'
            WHEN feed_hour = file_hour THEN 'agree' ELSE 'conflict' END AS outcome
FROM observations o FULL JOIN file_observations f USING (series_id, obs_date)
