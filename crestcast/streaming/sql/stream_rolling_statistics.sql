-- uses: observations
WITH series AS (
    SELECT series_id, max(obs_date) AS last_date, list(peak_hour ORDER BY obs_date DESC) AS hours
    FROM observations GROUP BY series_id
)
SELECT series_id, last_date, hours[1] AS last_hour,
       if(len(hours) >= 7, list_unique(hours[1:7])::INT, NULL) AS unique_7,
       if(len(hours) >= 7, list_avg(hours[1:7]), NULL) AS mean_7,
       if(len(hours) >= 7, list_stddev_samp(hours[1:7]), NULL) AS std_7,
       if(len(hours) >= 30, list_median(hours[1:30]), NULL) AS median_30
FROM series
