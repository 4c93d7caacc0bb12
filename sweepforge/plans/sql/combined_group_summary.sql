-- Across problems, runs grouped by optimizer and by architecture.
WITH {{current_runs}},
d AS (
  SELECT 'optimizer' AS dimension, optimizer AS grp, convergence, norm_loss FROM n
  UNION ALL
  SELECT 'architecture', architecture, convergence, norm_loss FROM n
)
SELECT dimension, grp, count(*) AS runs, avg(convergence) AS mean_convergence,
       avg(norm_loss) AS mean_norm_loss
FROM d GROUP BY dimension, grp
