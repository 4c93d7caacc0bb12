-- Every stored optimizer spelling with its canonical name and row count.
WITH s AS (
  SELECT optimizer AS raw FROM run_records
  UNION ALL
  SELECT optimizer FROM epoch_log
)
SELECT raw,
       CASE WHEN lower(trim(raw)) IN ('momentum_sgd', 'momentumsgd') THEN 'momentum'
            WHEN lower(trim(raw)) IN ('sgd', 'momentum', 'adabelief') THEN lower(trim(raw))
       END AS canonical,
       count(*) AS rows
FROM s GROUP BY raw
