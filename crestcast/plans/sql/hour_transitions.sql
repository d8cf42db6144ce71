-- uses: observations
SELECT a.series_id, a.peak_hour AS from_hour, b.peak_hour AS to_hour, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.series_id, a.peak_hour) AS share
FROM observations a JOIN observations b ON a.series_id = b.series_id AND b.obs_date = a.obs_date + 1
GROUP BY 1, 2, 3
