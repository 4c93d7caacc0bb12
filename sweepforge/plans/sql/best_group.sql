-- Arg-min group per dimension and field, ties to the group with the smallest run_id.
WITH {{current_runs}},
d AS (
  SELECT 'optimizer' AS dimension, optimizer AS grp, run_id, convergence, norm_loss FROM n
  UNION ALL
  SELECT 'architecture', architecture, run_id, convergence, norm_loss FROM n
),
g AS (
  SELECT dimension, grp, min(run_id) AS first_run, avg(convergence) AS mean_convergence,
         avg(norm_loss) AS mean_norm_loss
  FROM d GROUP BY dimension, grp
),
f AS (
  SELECT dimension, 'mean_convergence' AS field, grp, mean_convergence AS value, first_run FROM g
  UNION ALL
  SELECT dimension, 'mean_norm_loss', grp, mean_norm_loss, first_run FROM g
)
SELECT dimension, field, grp, value FROM f WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension, field ORDER BY value, first_run) = 1
