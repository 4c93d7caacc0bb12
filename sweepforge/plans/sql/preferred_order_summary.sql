-- Cross-problem summary in the preferred group order.
WITH {{current_runs}},
d AS (
  SELECT 'optimizer' AS dimension, optimizer AS grp, convergence, norm_loss FROM n
  UNION ALL
  SELECT 'architecture', architecture, convergence, norm_loss FROM n
),
s AS (
  SELECT dimension, grp, count(*) AS runs, avg(convergence) AS mean_convergence,
         avg(norm_loss) AS mean_norm_loss
  FROM d GROUP BY dimension, grp
),
p AS (
  SELECT *, CASE WHEN dimension = 'optimizer'
                 THEN list_position(['sgd', 'momentum', 'adabelief'], grp)
                 ELSE list_position(['A1', 'A2'], grp) END::INTEGER AS position
  FROM s
)
SELECT dimension, grp, position, runs, mean_convergence, mean_norm_loss
FROM p WHERE position > 0
ORDER BY CASE WHEN dimension = 'optimizer' THEN 0 ELSE 1 END, position
