-- Fixed model 4 inputs, 3 tanh units, 1 sigmoid unit (weights ((7i + 3j + 5l) mod 11 - 5) / 10) per scan.
WITH s AS (
  SELECT * FROM banknote_scans
  WHERE variance IS NOT NULL AND NOT isnan(variance) AND skewness IS NOT NULL
    AND NOT isnan(skewness) AND curtosis IS NOT NULL AND NOT isnan(curtosis)
    AND entropy IS NOT NULL AND NOT isnan(entropy)
  QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
),
h AS (SELECT scan_id, tanh(variance * (-0.5) + skewness * (0.2) + curtosis * (-0.2) + entropy * (0.5)) AS h0, tanh(variance * (-0.2) + skewness * (0.5) + curtosis * (0.1) + entropy * (-0.3)) AS h1, tanh(variance * (0.1) + skewness * (-0.3) + curtosis * (0.4) + entropy * (0.0)) AS h2 FROM s),
o AS (SELECT scan_id, h0 * (0.0) + h1 * (-0.4) + h2 * (0.3) AS o FROM h)
SELECT scan_id, CASE WHEN isnan(o) THEN o ELSE 1.0 / (1.0 + exp(-(CASE WHEN o < -500 THEN -500.0 WHEN o > 500 THEN 500.0 ELSE o END))) END AS score FROM o
