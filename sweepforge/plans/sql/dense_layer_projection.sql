-- First layer of the fixed model (weights ((7i + 3j + 5l) mod 11 - 5) / 10) per scan.
WITH s AS (
  SELECT * FROM banknote_scans
  WHERE variance IS NOT NULL AND NOT isnan(variance) AND skewness IS NOT NULL
    AND NOT isnan(skewness) AND curtosis IS NOT NULL AND NOT isnan(curtosis)
    AND entropy IS NOT NULL AND NOT isnan(entropy)
  QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
)
SELECT scan_id, [(variance * (-0.5) + skewness * (0.2) + curtosis * (-0.2) + entropy * (0.5)), (variance * (-0.2) + skewness * (0.5) + curtosis * (0.1) + entropy * (-0.3)), (variance * (0.1) + skewness * (-0.3) + curtosis * (0.4) + entropy * (0.0))] AS z FROM s
