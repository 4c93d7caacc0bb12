-- Current runs that differ only in learning_rate, with their convergence and final losses.
WITH {{current_runs}},
kept AS (SELECT * FROM m WHERE learning_rate IN (0.1::DOUBLE, 0.001::DOUBLE)),
g AS (
  SELECT config_id, architecture, optimizer, batch, count(*) AS n, count(DISTINCT learning_rate) AS nd
  FROM kept GROUP BY config_id, architecture, optimizer, batch
)
SELECT run_id, config_id, architecture, optimizer, batch, learning_rate, (CASE WHEN learning_rate = 0.1::DOUBLE THEN 1 ELSE 2 END)::INTEGER AS position,
       (g.n = 2 AND g.nd = 2) AS complete, convergence, final_train_loss, final_val_loss
FROM kept JOIN g USING (config_id, architecture, optimizer, batch)
