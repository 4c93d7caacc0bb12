ks AS (
  SELECT min(scan_id) AS scan_id, variance, skewness, curtosis, entropy, class
  FROM banknote_scans
  GROUP BY ALL
),
vks AS (
  SELECT * FROM ks
  WHERE variance IS NOT NULL AND NOT isnan(variance)
    AND skewness IS NOT NULL AND NOT isnan(skewness)
    AND curtosis IS NOT NULL AND NOT isnan(curtosis)
    AND entropy IS NOT NULL AND NOT isnan(entropy)
    AND class IN (0, 1)
)
