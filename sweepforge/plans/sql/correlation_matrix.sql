-- Pearson correlation of every ordered pair of regression data columns.
WITH {{building_samples}},
x AS (
  SELECT
    CASE WHEN NOT isnan(Relative_Compactness) THEN Relative_Compactness END AS c1,
    CASE WHEN NOT isnan(Surface_Area) THEN Surface_Area END AS c2,
    CASE WHEN NOT isnan(Wall_Area) THEN Wall_Area END AS c3,
    CASE WHEN NOT isnan(Roof_Area) THEN Roof_Area END AS c4,
    CASE WHEN NOT isnan(Overall_Height) THEN Overall_Height END AS c5,
    Orientation::DOUBLE AS c6,
    CASE WHEN NOT isnan(Glazing_Area) THEN Glazing_Area END AS c7,
    Glazing_Area_Distribution::DOUBLE AS c8,
    CASE WHEN NOT isnan(Heating_Load) THEN Heating_Load END AS c9,
    CASE WHEN NOT isnan(Cooling_Load) THEN Cooling_Load END AS c10
  FROM bs
),
names AS (
  SELECT * FROM (VALUES (1, 'Relative_Compactness'), (2, 'Surface_Area'), (3, 'Wall_Area'),
    (4, 'Roof_Area'), (5, 'Overall_Height'), (6, 'Orientation'), (7, 'Glazing_Area'),
    (8, 'Glazing_Area_Distribution'), (9, 'Heating_Load'), (10, 'Cooling_Load')) t(k, name)
),
l AS (
  SELECT row_number() OVER () AS rid, [c1, c2, c3, c4, c5, c6, c7, c8, c9, c10] AS v FROM x
),
p AS (
  SELECT a.k AS ka, b.k AS kb, l.v[a.k] AS va, l.v[b.k] AS vb
  FROM l, names a, names b
  WHERE l.v[a.k] IS NOT NULL AND l.v[b.k] IS NOT NULL
),
r AS (
  SELECT ka, kb, count(*) AS n, corr(va, vb) AS r, min(va) = max(va) AS ca,
         min(vb) = max(vb) AS cb
  FROM p GROUP BY ka, kb
)
SELECT a.name AS col_a, b.name AS col_b,
       CASE WHEN r.n IS NULL OR r.n < 2 OR r.ca OR r.cb THEN NULL
            WHEN a.k = b.k THEN 1.0 ELSE r.r END AS r
FROM names a CROSS JOIN names b LEFT JOIN r ON r.ka = a.k AND r.kb = b.k
