bs AS (
  SELECT min(building_id) AS building_id, Relative_Compactness, Surface_Area, Wall_Area,
         Roof_Area, Overall_Height, Orientation, Glazing_Area, Glazing_Area_Distribution,
         Heating_Load, Cooling_Load
  FROM building_surveys
  GROUP BY ALL
),
vbs AS (
  SELECT * FROM bs
  WHERE Relative_Compactness IS NOT NULL AND NOT isnan(Relative_Compactness)
    AND Surface_Area IS NOT NULL AND NOT isnan(Surface_Area)
    AND Wall_Area IS NOT NULL AND NOT isnan(Wall_Area)
    AND Roof_Area IS NOT NULL AND NOT isnan(Roof_Area)
    AND Overall_Height IS NOT NULL AND NOT isnan(Overall_Height)
    AND Orientation IS NOT NULL
    AND Glazing_Area IS NOT NULL AND NOT isnan(Glazing_Area)
    AND Glazing_Area_Distribution IS NOT NULL
    AND Heating_Load IS NOT NULL AND NOT isnan(Heating_Load)
)
