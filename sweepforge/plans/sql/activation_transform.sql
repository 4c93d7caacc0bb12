-- Each activation applied element-wise to every scan's feature vector.
WITH s AS (
  SELECT * FROM banknote_scans QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
),
v AS (SELECT scan_id, [variance, skewness, curtosis, entropy] AS x FROM s)
SELECT scan_id, 'relu' AS activation,
       list_transform(x, lambda e: CASE WHEN isnan(e) THEN e WHEN e > 0 THEN e
                                   WHEN e IS NOT NULL THEN 0.0 END) AS "values" FROM v
UNION ALL
SELECT scan_id, 'sigmoid', list_transform(x, lambda e: CASE WHEN isnan(e) THEN e ELSE
  1.0 / (1.0 + exp(-(CASE WHEN e < -500 THEN -500.0 WHEN e > 500 THEN 500.0 ELSE e END))) END) FROM v
UNION ALL
SELECT scan_id, 'tanh', list_transform(x, lambda e: tanh(e)) FROM v
UNION ALL
SELECT scan_id, 'linear', x FROM v
