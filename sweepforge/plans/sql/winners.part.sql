w AS (
  SELECT * FROM epoch_log
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY attempt DESC) = 1
)
