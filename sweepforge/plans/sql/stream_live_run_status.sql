-- Status per run after the whole log.
WITH {{winners}},
s AS (
  SELECT run_id, max(epoch)::INTEGER AS last_epoch,
         min(val_loss) FILTER (WHERE val_loss IS NOT NULL AND isfinite(val_loss)) AS best_val_loss,
         bool_or(coalesce(NOT isfinite(train_loss), false)
                 OR coalesce(NOT isfinite(val_loss), false)) AS diverged
  FROM w GROUP BY run_id
),
a AS (
  SELECT run_id, max(attempt)::INTEGER AS attempts, max(logged_at) AS last_logged_at
  FROM epoch_log GROUP BY run_id
)
SELECT s.run_id, s.last_epoch, a.attempts, s.best_val_loss, s.diverged, a.last_logged_at
FROM s JOIN a USING (run_id)
