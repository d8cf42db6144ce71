-- uses: day_points, point_distances
WITH RECURSIVE near AS (
    SELECT * FROM point_distances WHERE distance <= 1.5
), core AS (
    SELECT series_id, point_id FROM near GROUP BY ALL HAVING sum(other_n) >= 15
), links AS (
    SELECT series_id, point_id, other_id FROM near JOIN core USING (series_id, point_id)
), reached AS (
    SELECT series_id, point_id, point_id AS origin FROM core
    UNION
    SELECT series_id, other_id, origin FROM reached JOIN links USING (series_id, point_id)
    WHERE origin <= point_id
), clusters AS (
    SELECT series_id, point_id,
           (dense_rank() OVER (PARTITION BY series_id ORDER BY min(origin)) - 1)::INT AS number
    FROM reached GROUP BY series_id, point_id
)
SELECT series_id, obs_date, peak_hour, is_imputed,
       CASE WHEN core.point_id IS NOT NULL THEN 'core' WHEN number IS NOT NULL THEN 'border'
            ELSE 'noise' END AS point_kind,
       coalesce(number, -1) AS cluster_id, number IS NULL AS is_anomaly
FROM day_points
LEFT JOIN clusters USING (series_id, point_id)
LEFT JOIN core USING (series_id, point_id)
