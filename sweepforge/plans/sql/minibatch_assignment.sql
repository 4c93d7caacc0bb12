-- Position by ascending scan_id and mini-batch of 16.
WITH s AS (
  SELECT scan_id FROM banknote_scans
  WHERE variance IS NOT NULL AND NOT isnan(variance) AND skewness IS NOT NULL
    AND NOT isnan(skewness) AND curtosis IS NOT NULL AND NOT isnan(curtosis)
    AND entropy IS NOT NULL AND NOT isnan(entropy)
  QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
),
r AS (SELECT scan_id, row_number() OVER (ORDER BY scan_id) AS position FROM s)
SELECT scan_id, position, (position - 1) // 16 AS batch_id FROM r
