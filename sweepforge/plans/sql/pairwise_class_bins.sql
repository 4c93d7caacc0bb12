-- Counts per feature pair, class and 20 x 20 equal-width bin cell.
WITH {{banknote_samples}},
mm AS (SELECT min(variance) AS lo_variance, max(variance) AS hi_variance, min(skewness) AS lo_skewness, max(skewness) AS hi_skewness, min(curtosis) AS lo_curtosis, max(curtosis) AS hi_curtosis, min(entropy) AS lo_entropy, max(entropy) AS hi_entropy FROM vks),
b AS (
  SELECT class, 
    CASE WHEN mm.hi_variance = mm.lo_variance THEN 0 ELSE least(greatest(
      CASE WHEN variance < mm.lo_variance + floor((variance - mm.lo_variance) / ((mm.hi_variance - mm.lo_variance) / 20)) * ((mm.hi_variance - mm.lo_variance) / 20)
           THEN floor((variance - mm.lo_variance) / ((mm.hi_variance - mm.lo_variance) / 20)) - 1
           WHEN variance >= mm.lo_variance + (floor((variance - mm.lo_variance) / ((mm.hi_variance - mm.lo_variance) / 20)) + 1) * ((mm.hi_variance - mm.lo_variance) / 20)
           THEN floor((variance - mm.lo_variance) / ((mm.hi_variance - mm.lo_variance) / 20)) + 1
           ELSE floor((variance - mm.lo_variance) / ((mm.hi_variance - mm.lo_variance) / 20)) END, 0), 19) END::INTEGER AS b_variance,
    CASE WHEN mm.hi_skewness = mm.lo_skewness THEN 0 ELSE least(greatest(
      CASE WHEN skewness < mm.lo_skewness + floor((skewness - mm.lo_skewness) / ((mm.hi_skewness - mm.lo_skewness) / 20)) * ((mm.hi_skewness - mm.lo_skewness) / 20)
           THEN floor((skewness - mm.lo_skewness) / ((mm.hi_skewness - mm.lo_skewness) / 20)) - 1
           WHEN skewness >= mm.lo_skewness + (floor((skewness - mm.lo_skewness) / ((mm.hi_skewness - mm.lo_skewness) / 20)) + 1) * ((mm.hi_skewness - mm.lo_skewness) / 20)
           THEN floor((skewness - mm.lo_skewness) / ((mm.hi_skewness - mm.lo_skewness) / 20)) + 1
           ELSE floor((skewness - mm.lo_skewness) / ((mm.hi_skewness - mm.lo_skewness) / 20)) END, 0), 19) END::INTEGER AS b_skewness,
    CASE WHEN mm.hi_curtosis = mm.lo_curtosis THEN 0 ELSE least(greatest(
      CASE WHEN curtosis < mm.lo_curtosis + floor((curtosis - mm.lo_curtosis) / ((mm.hi_curtosis - mm.lo_curtosis) / 20)) * ((mm.hi_curtosis - mm.lo_curtosis) / 20)
           THEN floor((curtosis - mm.lo_curtosis) / ((mm.hi_curtosis - mm.lo_curtosis) / 20)) - 1
           WHEN curtosis >= mm.lo_curtosis + (floor((curtosis - mm.lo_curtosis) / ((mm.hi_curtosis - mm.lo_curtosis) / 20)) + 1) * ((mm.hi_curtosis - mm.lo_curtosis) / 20)
           THEN floor((curtosis - mm.lo_curtosis) / ((mm.hi_curtosis - mm.lo_curtosis) / 20)) + 1
           ELSE floor((curtosis - mm.lo_curtosis) / ((mm.hi_curtosis - mm.lo_curtosis) / 20)) END, 0), 19) END::INTEGER AS b_curtosis,
    CASE WHEN mm.hi_entropy = mm.lo_entropy THEN 0 ELSE least(greatest(
      CASE WHEN entropy < mm.lo_entropy + floor((entropy - mm.lo_entropy) / ((mm.hi_entropy - mm.lo_entropy) / 20)) * ((mm.hi_entropy - mm.lo_entropy) / 20)
           THEN floor((entropy - mm.lo_entropy) / ((mm.hi_entropy - mm.lo_entropy) / 20)) - 1
           WHEN entropy >= mm.lo_entropy + (floor((entropy - mm.lo_entropy) / ((mm.hi_entropy - mm.lo_entropy) / 20)) + 1) * ((mm.hi_entropy - mm.lo_entropy) / 20)
           THEN floor((entropy - mm.lo_entropy) / ((mm.hi_entropy - mm.lo_entropy) / 20)) + 1
           ELSE floor((entropy - mm.lo_entropy) / ((mm.hi_entropy - mm.lo_entropy) / 20)) END, 0), 19) END::INTEGER AS b_entropy
  FROM vks, mm
),
p AS (
  SELECT 'variance' AS feature_a, 'skewness' AS feature_b, class, b_variance AS bin_a, b_skewness AS bin_b FROM b
  UNION ALL
  SELECT 'variance' AS feature_a, 'curtosis' AS feature_b, class, b_variance AS bin_a, b_curtosis AS bin_b FROM b
  UNION ALL
  SELECT 'variance' AS feature_a, 'entropy' AS feature_b, class, b_variance AS bin_a, b_entropy AS bin_b FROM b
  UNION ALL
  SELECT 'skewness' AS feature_a, 'variance' AS feature_b, class, b_skewness AS bin_a, b_variance AS bin_b FROM b
  UNION ALL
  SELECT 'skewness' AS feature_a, 'curtosis' AS feature_b, class, b_skewness AS bin_a, b_curtosis AS bin_b FROM b
  UNION ALL
  SELECT 'skewness' AS feature_a, 'entropy' AS feature_b, class, b_skewness AS bin_a, b_entropy AS bin_b FROM b
  UNION ALL
  SELECT 'curtosis' AS feature_a, 'variance' AS feature_b, class, b_curtosis AS bin_a, b_variance AS bin_b FROM b
  UNION ALL
  SELECT 'curtosis' AS feature_a, 'skewness' AS feature_b, class, b_curtosis AS bin_a, b_skewness AS bin_b FROM b
  UNION ALL
  SELECT 'curtosis' AS feature_a, 'entropy' AS feature_b, class, b_curtosis AS bin_a, b_entropy AS bin_b FROM b
  UNION ALL
  SELECT 'entropy' AS feature_a, 'variance' AS feature_b, class, b_entropy AS bin_a, b_variance AS bin_b FROM b
  UNION ALL
  SELECT 'entropy' AS feature_a, 'skewness' AS feature_b, class, b_entropy AS bin_a, b_skewness AS bin_b FROM b
  UNION ALL
  SELECT 'entropy' AS feature_a, 'curtosis' AS feature_b, class, b_entropy AS bin_a, b_curtosis AS bin_b FROM b
)
SELECT feature_a, feature_b, class, bin_a, bin_b, count(*) AS rows
FROM p GROUP BY ALL
