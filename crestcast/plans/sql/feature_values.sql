-- One row per feature of each row of "features", with null values kept.
SELECT series_id, obs_date, feature, value
FROM (SELECT series_id, obs_date, COLUMNS(* EXCLUDE (series_id, obs_date, peak_hour))::DOUBLE
      FROM features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (series_id, obs_date))))
