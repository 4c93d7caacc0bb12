-- Equal-width histogram of Heating_Load over distinct regression samples, empty bins kept.
WITH {{building_samples}},
v AS (SELECT Heating_Load AS v FROM bs WHERE Heating_Load IS NOT NULL AND NOT isnan(Heating_Load)),
st AS (
  SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.75) AS q3
  FROM v
),
w AS (SELECT *, hi - lo AS rng, (hi - lo) / (log2(n) + 1) AS sturges FROM st),
b AS (
  SELECT *, CASE WHEN n = 0 OR rng <= 0 THEN 1
                 ELSE greatest(1, ceil(rng / CASE WHEN q3 - q1 = 0 THEN sturges
                                                  ELSE least(2 * (q3 - q1) * pow(n, -1 / 3), sturges)
                                             END))::BIGINT END AS bins
  FROM w
),
p AS (
  SELECT b.*, CASE WHEN rng > 0 THEN rng / bins ELSE 1.0 END AS width FROM b
),
k AS (
  SELECT v.v, p.lo, p.width, p.bins, floor((v.v - p.lo) / p.width)::BIGINT AS k0 FROM v, p
),
kb AS (
  SELECT least(greatest(CASE WHEN v < lo + k0 * width THEN k0 - 1
                             WHEN v >= lo + (k0 + 1) * width THEN k0 + 1 ELSE k0 END, 0),
               bins - 1) AS bin
  FROM k
),
counts AS (SELECT bin, count(*) AS c FROM kb GROUP BY bin),
edges AS (
  SELECT i AS bin, p.lo + i * (p.rng / p.bins) AS lower, p.lo + (i + 1) * (p.rng / p.bins) AS upper
  FROM p, LATERAL (SELECT unnest(generate_series(0, p.bins - 1)) AS i)
  WHERE p.n > 0
)
SELECT e.bin::INTEGER AS bin, e.lower, e.upper, coalesce(c.c, 0) AS count
FROM edges e LEFT JOIN counts c USING (bin)
