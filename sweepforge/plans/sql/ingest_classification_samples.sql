-- One valid row per scan_id.
SELECT * FROM banknote_scans
WHERE variance IS NOT NULL AND NOT isnan(variance) AND skewness IS NOT NULL
  AND NOT isnan(skewness) AND curtosis IS NOT NULL AND NOT isnan(curtosis)
  AND entropy IS NOT NULL AND NOT isnan(entropy) AND class IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
