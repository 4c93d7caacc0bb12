-- Mean BCE gradient of every weight of the fixed model (weights ((7i + 3j + 5l) mod 11 - 5) / 10) over labelled scans.
WITH s AS (
  SELECT * FROM banknote_scans
  WHERE variance IS NOT NULL AND NOT isnan(variance) AND skewness IS NOT NULL
    AND NOT isnan(skewness) AND curtosis IS NOT NULL AND NOT isnan(curtosis)
    AND entropy IS NOT NULL AND NOT isnan(entropy) AND class IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
),
c AS (SELECT count(*) AS n FROM s),
h AS (SELECT *, class::DOUBLE AS y, tanh(variance * (-0.5) + skewness * (0.2) + curtosis * (-0.2) + entropy * (0.5)) AS h0, tanh(variance * (-0.2) + skewness * (0.5) + curtosis * (0.1) + entropy * (-0.3)) AS h1, tanh(variance * (0.1) + skewness * (-0.3) + curtosis * (0.4) + entropy * (0.0)) AS h2 FROM s),
o AS (SELECT *, h0 * (0.0) + h1 * (-0.4) + h2 * (0.3) AS o FROM h),
p AS (SELECT *, 1.0 / (1.0 + exp(-(CASE WHEN o < -500 THEN -500.0 WHEN o > 500 THEN 500.0 ELSE o END))) AS p FROM o),
q AS (SELECT *, least(greatest(p, 1e-12), 1 - 1e-12) AS q FROM p),
d AS (SELECT *, -(y / q - (1 - y) / (1 - q)) * p * (1 - p) AS g2 FROM q)
SELECT layer::INTEGER AS layer, i::INTEGER AS i, j::INTEGER AS j, grad FROM (
  SELECT 1 AS layer, 0 AS i, 0 AS j, sum(h0 * g2) / (SELECT n FROM c) AS grad FROM d
  UNION ALL
  SELECT 1 AS layer, 1 AS i, 0 AS j, sum(h1 * g2) / (SELECT n FROM c) AS grad FROM d
  UNION ALL
  SELECT 1 AS layer, 2 AS i, 0 AS j, sum(h2 * g2) / (SELECT n FROM c) AS grad FROM d
  UNION ALL
  SELECT 0, 0, 0, sum(variance * g2 * (0.0) * (1 - h0 * h0)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 0, 1, sum(variance * g2 * (-0.4) * (1 - h1 * h1)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 0, 2, sum(variance * g2 * (0.3) * (1 - h2 * h2)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 1, 0, sum(skewness * g2 * (0.0) * (1 - h0 * h0)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 1, 1, sum(skewness * g2 * (-0.4) * (1 - h1 * h1)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 1, 2, sum(skewness * g2 * (0.3) * (1 - h2 * h2)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 2, 0, sum(curtosis * g2 * (0.0) * (1 - h0 * h0)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 2, 1, sum(curtosis * g2 * (-0.4) * (1 - h1 * h1)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 2, 2, sum(curtosis * g2 * (0.3) * (1 - h2 * h2)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 3, 0, sum(entropy * g2 * (0.0) * (1 - h0 * h0)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 3, 1, sum(entropy * g2 * (-0.4) * (1 - h1 * h1)) / (SELECT n FROM c) FROM d
  UNION ALL
  SELECT 0, 3, 2, sum(entropy * g2 * (0.3) * (1 - h2 * h2)) / (SELECT n FROM c) FROM d
)
