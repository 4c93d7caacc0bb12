-- count, mean, sample std, min, exact quartiles and max of each regression data column.
WITH {{building_samples}},
l AS (
  SELECT f.col, f.v FROM bs,
  LATERAL (SELECT unnest([
    {'col': 'Relative_Compactness', 'v': Relative_Compactness::DOUBLE},
    {'col': 'Surface_Area', 'v': Surface_Area::DOUBLE},
    {'col': 'Wall_Area', 'v': Wall_Area::DOUBLE},
    {'col': 'Roof_Area', 'v': Roof_Area::DOUBLE},
    {'col': 'Overall_Height', 'v': Overall_Height::DOUBLE},
    {'col': 'Orientation', 'v': Orientation::DOUBLE},
    {'col': 'Glazing_Area', 'v': Glazing_Area::DOUBLE},
    {'col': 'Glazing_Area_Distribution', 'v': Glazing_Area_Distribution::DOUBLE},
    {'col': 'Heating_Load', 'v': Heating_Load::DOUBLE},
    {'col': 'Cooling_Load', 'v': Cooling_Load::DOUBLE}
  ], recursive := true)) f
  WHERE f.v IS NOT NULL AND NOT isnan(f.v)
)
SELECT col AS "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY col
