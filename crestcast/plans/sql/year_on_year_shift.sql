-- uses: observations
WITH shares AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start, peak_hour,
           sum(count(*)) OVER (PARTITION BY series_id, month_start)::BIGINT AS n_days,
           count(*) / n_days AS share
    FROM observations GROUP BY 1, 2, 3
)
-- Half the summed differences is one minus the overlap of the two distributions.
SELECT a.series_id, a.month_start, a.n_days, b.n_days AS n_days_before,
       1 - sum(if(a.peak_hour = b.peak_hour, least(a.share, b.share), 0)) AS distance
FROM shares a
JOIN shares b ON a.series_id = b.series_id AND a.month_start = b.month_start + INTERVAL 1 YEAR
GROUP BY ALL
