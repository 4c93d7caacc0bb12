cur AS (
  SELECT * FROM run_records
  QUALIFY row_number() OVER (PARTITION BY run_id
                             ORDER BY finished_at DESC, test_metric DESC NULLS LAST) = 1
),
canon AS (
  SELECT * REPLACE (CASE WHEN lower(trim(optimizer)) IN ('momentum_sgd', 'momentumsgd')
                         THEN 'momentum' ELSE lower(trim(optimizer)) END AS optimizer)
  FROM cur
),
m AS (
  SELECT *,
         train_loss_history[-1] AS final_train_loss,
         val_loss_history[-1] AS final_val_loss,
         greatest(1e-4, 0.01 * abs(train_loss_history[-1])) AS tolerance,
         list_min(list_filter(val_loss_history, lambda x: x IS NOT NULL AND isfinite(x))) AS min_val_loss,
         CASE
           WHEN train_loss_history IS NULL OR len(train_loss_history) = 0 THEN NULL
           WHEN NOT coalesce(isfinite(train_loss_history[-1]), false) THEN len(train_loss_history)
           ELSE least(len(train_loss_history), 1 + coalesce(list_max(list_transform(
                  generate_series(1, len(train_loss_history)),
                  lambda i: CASE WHEN isnan(train_loss_history[i])
                              OR train_loss_history[i] < train_loss_history[-1]
                                   - greatest(1e-4, 0.01 * abs(train_loss_history[-1]))
                              OR train_loss_history[i] > train_loss_history[-1]
                                   + greatest(1e-4, 0.01 * abs(train_loss_history[-1]))
                            THEN i ELSE 0 END)), 0))
         END::INTEGER AS convergence
  FROM canon
),
b AS (
  SELECT problem_name, min(min_val_loss) AS lo, max(min_val_loss) AS hi FROM m GROUP BY 1
),
n AS (
  SELECT m.*, CASE WHEN m.min_val_loss IS NULL THEN NULL
                   WHEN b.hi = b.lo THEN 0.0
                   ELSE (m.min_val_loss - b.lo) / (b.hi - b.lo) END AS norm_loss
  FROM m JOIN b USING (problem_name)
)
