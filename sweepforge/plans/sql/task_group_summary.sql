-- Per problem, runs grouped by optimizer and by architecture.
WITH {{current_runs}},
d AS (
  SELECT problem_name, 'optimizer' AS dimension, optimizer AS grp, convergence, min_val_loss FROM m
  UNION ALL
  SELECT problem_name, 'architecture', architecture, convergence, min_val_loss FROM m
)
SELECT problem_name, dimension, grp, count(*) AS runs, avg(convergence) AS mean_convergence,
       avg(min_val_loss) AS mean_min_val_loss
FROM d GROUP BY problem_name, dimension, grp
