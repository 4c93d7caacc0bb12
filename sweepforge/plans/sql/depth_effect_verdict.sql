-- Depth (hidden layers) with the fastest convergence and with the lowest normalised loss.
WITH {{current_runs}},
a AS (
  SELECT config_id, architectures[i].name AS architecture,
         len(architectures[i].layers) - 1 AS depth, i
  FROM experiment_configs,
       LATERAL (SELECT unnest(generate_series(1, len(architectures))) AS i)
),
fa AS (
  SELECT config_id, architecture, depth FROM a
  WHERE architecture IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY config_id, architecture ORDER BY i) = 1
),
per AS (
  SELECT depth, avg(convergence) AS c, avg(norm_loss) AS l
  FROM n JOIN fa USING (config_id, architecture)
  WHERE depth IS NOT NULL
  GROUP BY depth
),
fast AS (SELECT depth FROM per WHERE c IS NOT NULL ORDER BY c, depth LIMIT 1),
good AS (SELECT depth FROM per WHERE l IS NOT NULL ORDER BY l, depth LIMIT 1)
SELECT (SELECT depth FROM fast)::INTEGER AS faster_depth,
       (SELECT depth FROM good)::INTEGER AS better_depth,
       (SELECT depth FROM fast) = (SELECT depth FROM good) AS agree
