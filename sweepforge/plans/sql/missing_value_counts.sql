-- Missing (NULL or NaN) values per data column of the distinct regression samples.
WITH {{building_samples}},
c AS (
  SELECT
    count(*) FILTER (WHERE Relative_Compactness IS NULL OR isnan(Relative_Compactness)) AS c1,
    count(*) FILTER (WHERE Surface_Area IS NULL OR isnan(Surface_Area)) AS c2,
    count(*) FILTER (WHERE Wall_Area IS NULL OR isnan(Wall_Area)) AS c3,
    count(*) FILTER (WHERE Roof_Area IS NULL OR isnan(Roof_Area)) AS c4,
    count(*) FILTER (WHERE Overall_Height IS NULL OR isnan(Overall_Height)) AS c5,
    count(*) FILTER (WHERE Orientation IS NULL) AS c6,
    count(*) FILTER (WHERE Glazing_Area IS NULL OR isnan(Glazing_Area)) AS c7,
    count(*) FILTER (WHERE Glazing_Area_Distribution IS NULL) AS c8,
    count(*) FILTER (WHERE Heating_Load IS NULL OR isnan(Heating_Load)) AS c9,
    count(*) FILTER (WHERE Cooling_Load IS NULL OR isnan(Cooling_Load)) AS c10
  FROM bs
)
SELECT 'Relative_Compactness' AS "column", c1 AS missing FROM c UNION ALL
SELECT 'Surface_Area', c2 FROM c UNION ALL
SELECT 'Wall_Area', c3 FROM c UNION ALL
SELECT 'Roof_Area', c4 FROM c UNION ALL
SELECT 'Overall_Height', c5 FROM c UNION ALL
SELECT 'Orientation', c6 FROM c UNION ALL
SELECT 'Glazing_Area', c7 FROM c UNION ALL
SELECT 'Glazing_Area_Distribution', c8 FROM c UNION ALL
SELECT 'Heating_Load', c9 FROM c UNION ALL
SELECT 'Cooling_Load', c10 FROM c UNION ALL
SELECT 'TOTAL', c1 + c2 + c3 + c4 + c5 + c6 + c7 + c8 + c9 + c10 FROM c
