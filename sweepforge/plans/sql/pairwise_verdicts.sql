-- Winner per complete matched pair (A1 vs A2; learning rate 0.1 vs 0.001).
WITH {{current_runs}},
arch AS (
  SELECT 'architecture' AS factor, config_id, optimizer, learning_rate, batch,
         count(*) FILTER (WHERE architecture = 'A1') AS n1,
         count(*) FILTER (WHERE architecture = 'A2') AS n2,
         max(run_id) FILTER (WHERE architecture = 'A1') AS r1,
         max(run_id) FILTER (WHERE architecture = 'A2') AS r2
  FROM m WHERE architecture IN ('A1', 'A2')
  GROUP BY config_id, optimizer, learning_rate, batch
),
lr AS (
  SELECT 'learning_rate' AS factor, config_id, architecture, optimizer, batch,
         count(*) FILTER (WHERE learning_rate = 0.1::DOUBLE) AS n1,
         count(*) FILTER (WHERE learning_rate = 0.001::DOUBLE) AS n2,
         max(run_id) FILTER (WHERE learning_rate = 0.1::DOUBLE) AS r1,
         max(run_id) FILTER (WHERE learning_rate = 0.001::DOUBLE) AS r2
  FROM m WHERE learning_rate IN (0.1::DOUBLE, 0.001::DOUBLE)
  GROUP BY config_id, architecture, optimizer, batch
),
pairs AS (
  SELECT factor, r1, r2 FROM arch WHERE n1 = 1 AND n2 = 1
  UNION ALL
  SELECT factor, r1, r2 FROM lr WHERE n1 = 1 AND n2 = 1
)
SELECT p.factor, p.r1 AS first_run_id, p.r2 AS second_run_id,
       CASE WHEN a.convergence IS NULL OR b.convergence IS NULL THEN 'tie'
            WHEN a.convergence < b.convergence THEN 'first'
            WHEN a.convergence > b.convergence THEN 'second' ELSE 'tie' END AS conv_winner,
       CASE WHEN a.final_train_loss IS NULL OR b.final_train_loss IS NULL
              OR isnan(a.final_train_loss) OR isnan(b.final_train_loss) THEN 'tie'
            WHEN a.final_train_loss < b.final_train_loss THEN 'first'
            WHEN a.final_train_loss > b.final_train_loss THEN 'second' ELSE 'tie' END AS train_winner,
       CASE WHEN a.final_val_loss IS NULL OR b.final_val_loss IS NULL
              OR isnan(a.final_val_loss) OR isnan(b.final_val_loss) THEN 'tie'
            WHEN a.final_val_loss < b.final_val_loss THEN 'first'
            WHEN a.final_val_loss > b.final_val_loss THEN 'second' ELSE 'tie' END AS val_winner
FROM pairs p JOIN m a ON a.run_id = p.r1 JOIN m b ON b.run_id = p.r2
