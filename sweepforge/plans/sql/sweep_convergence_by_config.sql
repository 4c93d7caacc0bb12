-- Per config over current runs: early stops and the spread of best validation losses.
WITH {{current_runs}},
best AS (
  SELECT config_id, problem_name, stopped_early,
         list_min(list_filter(val_loss_history, lambda x: x IS NOT NULL AND isfinite(x))) AS b
  FROM cur
)
SELECT config_id, problem_name, count(*) AS runs,
       count(*) FILTER (WHERE stopped_early) AS stopped_early_runs,
       (count(*) FILTER (WHERE stopped_early)) / count(*) AS stopped_early_share,
       count(b) AS runs_with_loss, min(b) AS best_loss_min, max(b) AS best_loss_max,
       max(b) - min(b) AS best_loss_range, avg(b) AS best_loss_mean,
       stddev_samp(b) AS best_loss_stddev
FROM best GROUP BY config_id, problem_name
