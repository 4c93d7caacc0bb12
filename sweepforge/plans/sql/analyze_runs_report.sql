-- Per-problem and cross-problem summaries by optimizer and by architecture.
WITH {{current_runs}},
d AS (
  SELECT problem_name AS scope, 'optimizer' AS dimension, optimizer AS grp, convergence,
         min_val_loss AS loss FROM n
  UNION ALL
  SELECT problem_name, 'architecture', architecture, convergence, min_val_loss FROM n
  UNION ALL
  SELECT 'all', 'optimizer', optimizer, convergence, norm_loss FROM n
  UNION ALL
  SELECT 'all', 'architecture', architecture, convergence, norm_loss FROM n
)
SELECT scope, dimension, grp, count(*) AS runs, avg(convergence) AS mean_convergence,
       avg(loss) AS mean_loss
FROM d GROUP BY scope, dimension, grp
