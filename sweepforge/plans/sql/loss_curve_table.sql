-- Long table of each current run's histories by epoch.
WITH {{current_runs}},
s AS (
  SELECT *, greatest(coalesce(len(train_loss_history), 0), coalesce(len(val_loss_history), 0),
                     coalesce(len(val_metric_history), 0)) AS mlen
  FROM cur
),
e AS (
  SELECT s.*, unnest(generate_series(1, mlen)) AS epoch FROM s WHERE mlen > 0
)
SELECT run_id, epoch::INTEGER AS epoch, train_loss_history[epoch] AS train_loss,
       val_loss_history[epoch] AS val_loss, val_metric_history[epoch] AS val_metric,
       epochs_ran AS end_epoch
FROM e
