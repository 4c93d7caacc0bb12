-- Box statistics of each classification feature, raw and standardised on the same rows.
WITH {{banknote_samples}},
st AS (
  SELECT avg(variance) AS m_variance, CASE WHEN min(variance) = max(variance) OR stddev_pop(variance) = 0 THEN 1e-8 ELSE stddev_pop(variance) END AS s_variance, avg(skewness) AS m_skewness, CASE WHEN min(skewness) = max(skewness) OR stddev_pop(skewness) = 0 THEN 1e-8 ELSE stddev_pop(skewness) END AS s_skewness, avg(curtosis) AS m_curtosis, CASE WHEN min(curtosis) = max(curtosis) OR stddev_pop(curtosis) = 0 THEN 1e-8 ELSE stddev_pop(curtosis) END AS s_curtosis, avg(entropy) AS m_entropy, CASE WHEN min(entropy) = max(entropy) OR stddev_pop(entropy) = 0 THEN 1e-8 ELSE stddev_pop(entropy) END AS s_entropy
  FROM vks
),
l AS (
  SELECT 'raw' AS stage, e.feature, e.v FROM vks,
  LATERAL (SELECT unnest([
    {'feature': 'variance', 'v': variance},
    {'feature': 'skewness', 'v': skewness},
    {'feature': 'curtosis', 'v': curtosis},
    {'feature': 'entropy', 'v': entropy}
  ], recursive := true)) e
  UNION ALL
  SELECT 'scaled', e.feature, e.v FROM vks, st,
  LATERAL (SELECT unnest([
    
    {'feature': 'variance', 'v': (variance - m_variance) / s_variance},
    {'feature': 'skewness', 'v': (skewness - m_skewness) / s_skewness},
    {'feature': 'curtosis', 'v': (curtosis - m_curtosis) / s_curtosis},
    {'feature': 'entropy', 'v': (entropy - m_entropy) / s_entropy}
  ], recursive := true)) e
),
q AS (
  SELECT stage, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY stage, feature
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.stage, f.feature, f.q1, f.median, f.q3,
       min(l.v) FILTER (WHERE l.v >= f.lf) AS lower_whisker,
       max(l.v) FILTER (WHERE l.v <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE l.v < f.lf OR l.v > f.uf) AS outliers
FROM l JOIN f USING (stage, feature)
GROUP BY f.stage, f.feature, f.q1, f.median, f.q3
