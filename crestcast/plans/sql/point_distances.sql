-- uses: day_points
WITH points AS (SELECT series_id, point_id, point, count(*) AS n FROM day_points GROUP BY ALL)
SELECT series_id, a.point_id, a.n, b.point_id AS other_id, b.n AS other_n,
       list_distance(a.point::DOUBLE[], b.point::DOUBLE[]) AS distance
FROM points a JOIN points b USING (series_id)
WHERE distance <= 2
