-- Mean and population std of each regression feature over valid distinct samples.
WITH {{building_samples}},
l AS (
  SELECT f.feature, f.pos, f.v FROM vbs,
  LATERAL (SELECT unnest([
    {'feature': 'Relative_Compactness', 'pos': 1, 'v': Relative_Compactness::DOUBLE},
    {'feature': 'Surface_Area', 'pos': 2, 'v': Surface_Area::DOUBLE},
    {'feature': 'Wall_Area', 'pos': 3, 'v': Wall_Area::DOUBLE},
    {'feature': 'Roof_Area', 'pos': 4, 'v': Roof_Area::DOUBLE},
    {'feature': 'Overall_Height', 'pos': 5, 'v': Overall_Height::DOUBLE},
    {'feature': 'Orientation', 'pos': 6, 'v': Orientation::DOUBLE},
    {'feature': 'Glazing_Area', 'pos': 7, 'v': Glazing_Area::DOUBLE},
    {'feature': 'Glazing_Area_Distribution', 'pos': 8, 'v': Glazing_Area_Distribution::DOUBLE}
  ], recursive := true)) f
)
SELECT feature, avg(v) AS mean,
       CASE WHEN min(v) = max(v) OR stddev_pop(v) = 0 THEN 1e-8 ELSE stddev_pop(v) END AS std
FROM l GROUP BY feature
