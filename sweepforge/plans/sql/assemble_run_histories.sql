-- One record per run with its winning per-epoch values as arrays in epoch order.
WITH {{winners}},
t AS (
  SELECT run_id, config_id, problem_name, architecture,
         CASE WHEN lower(trim(optimizer)) IN ('momentum_sgd', 'momentumsgd') THEN 'momentum'
              ELSE lower(trim(optimizer)) END AS optimizer, learning_rate, batch
  FROM w QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) = 1
),
h AS (
  SELECT run_id, count(*)::INTEGER AS epochs_ran, max(epoch)::INTEGER AS last_epoch,
         list(train_loss ORDER BY epoch) AS train_loss_history,
         list(val_loss ORDER BY epoch) AS val_loss_history,
         list(val_metric ORDER BY epoch) AS val_metric_history
  FROM w GROUP BY run_id
)
SELECT t.*, h.epochs_ran, h.last_epoch, h.train_loss_history, h.val_loss_history,
       h.val_metric_history
FROM t JOIN h USING (run_id)
