-- Position, name, type, non-missing and row counts of every column of the distinct regression samples.
WITH d AS (
  SELECT min(building_id) AS building_id, Relative_Compactness, Surface_Area, Wall_Area,
         Roof_Area, Overall_Height, Orientation, Glazing_Area, Glazing_Area_Distribution,
         Heating_Load, Cooling_Load, arg_min(surveyed_at, building_id) AS surveyed_at
  FROM building_surveys GROUP BY ALL
),
c AS (
  SELECT count(*) AS n,
    count(building_id) AS c1,
    count(*) FILTER (WHERE Relative_Compactness IS NOT NULL AND NOT isnan(Relative_Compactness)) AS c2,
    count(*) FILTER (WHERE Surface_Area IS NOT NULL AND NOT isnan(Surface_Area)) AS c3,
    count(*) FILTER (WHERE Wall_Area IS NOT NULL AND NOT isnan(Wall_Area)) AS c4,
    count(*) FILTER (WHERE Roof_Area IS NOT NULL AND NOT isnan(Roof_Area)) AS c5,
    count(*) FILTER (WHERE Overall_Height IS NOT NULL AND NOT isnan(Overall_Height)) AS c6,
    count(Orientation) AS c7,
    count(*) FILTER (WHERE Glazing_Area IS NOT NULL AND NOT isnan(Glazing_Area)) AS c8,
    count(Glazing_Area_Distribution) AS c9,
    count(*) FILTER (WHERE Heating_Load IS NOT NULL AND NOT isnan(Heating_Load)) AS c10,
    count(*) FILTER (WHERE Cooling_Load IS NOT NULL AND NOT isnan(Cooling_Load)) AS c11,
    count(surveyed_at) AS c12
  FROM d
)
SELECT * FROM (
  SELECT 1 AS position, 'building_id' AS "column", 'BIGINT' AS type, c1 AS non_missing, n AS rows FROM c UNION ALL
  SELECT 2, 'Relative_Compactness', 'DOUBLE', c2, n FROM c UNION ALL
  SELECT 3, 'Surface_Area', 'DOUBLE', c3, n FROM c UNION ALL
  SELECT 4, 'Wall_Area', 'DOUBLE', c4, n FROM c UNION ALL
  SELECT 5, 'Roof_Area', 'DOUBLE', c5, n FROM c UNION ALL
  SELECT 6, 'Overall_Height', 'DOUBLE', c6, n FROM c UNION ALL
  SELECT 7, 'Orientation', 'INT', c7, n FROM c UNION ALL
  SELECT 8, 'Glazing_Area', 'DOUBLE', c8, n FROM c UNION ALL
  SELECT 9, 'Glazing_Area_Distribution', 'INT', c9, n FROM c UNION ALL
  SELECT 10, 'Heating_Load', 'DOUBLE', c10, n FROM c UNION ALL
  SELECT 11, 'Cooling_Load', 'DOUBLE', c11, n FROM c UNION ALL
  SELECT 12, 'surveyed_at', 'TIMESTAMP', c12, n FROM c
)
