-- uses: point_distances
WITH near AS (
    SELECT *, unnest([5, 15, 30]) AS min_neighbours
    FROM (SELECT *, unnest([1.0, 1.5, 2.0])::DOUBLE AS radius FROM point_distances)
    WHERE distance <= radius
), density AS (
    SELECT radius, min_neighbours, series_id, point_id AS other_id,
           sum(other_n) >= min_neighbours AS is_core
    FROM near GROUP BY 1, 2, 3, 4
), kinds AS (
    SELECT radius, min_neighbours, series_id, point_id, n,
           bool_or(is_core AND other_id = point_id) AS is_core, bool_or(is_core) AS is_reached
    FROM near JOIN density USING (radius, min_neighbours, series_id, other_id) GROUP BY ALL
)
SELECT radius, min_neighbours, sum(n * is_core::INT)::BIGINT AS n_core,
       sum(n * (is_reached AND NOT is_core)::INT)::BIGINT AS n_border,
       sum(n * (NOT is_reached)::INT)::BIGINT AS n_noise,
       count(DISTINCT series_id) FILTER (NOT is_reached) AS n_series_with_noise
FROM kinds GROUP BY ALL
