-- Runs whose epoch log has missing epochs, re-logged epochs, copy rows or epochs below 1.
WITH r AS (
  SELECT run_id, attempt, epoch, count(*) AS n FROM epoch_log GROUP BY ALL
),
e AS (
  SELECT run_id, epoch, count(*) AS attempts, sum(n) AS n FROM r GROUP BY ALL
),
g AS (
  SELECT run_id, epoch,
         coalesce(lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch), 0) AS prev
  FROM e WHERE epoch >= 1
),
gaps AS (
  SELECT run_id,
         list({'first': prev + 1, 'last': epoch - 1} ORDER BY epoch) AS missing_ranges,
         sum(epoch - prev - 1)::BIGINT AS missing_epochs
  FROM g WHERE epoch - prev > 1 GROUP BY run_id
),
per AS (
  SELECT run_id,
         count(*) FILTER (WHERE epoch >= 1)::INTEGER AS epochs_logged,
         max(epoch) FILTER (WHERE epoch >= 1) AS last_epoch,
         count(*) FILTER (WHERE epoch >= 1 AND attempts > 1)::BIGINT AS relogged_epochs,
         sum(n - attempts)::BIGINT AS copy_rows,
         coalesce(sum(n) FILTER (WHERE epoch < 1), 0)::BIGINT AS invalid_epoch_rows
  FROM e GROUP BY run_id
)
SELECT per.run_id, epochs_logged, last_epoch, coalesce(missing_epochs, 0)::BIGINT AS missing_epochs,
       coalesce(missing_ranges, []) AS missing_ranges,
       relogged_epochs, copy_rows, invalid_epoch_rows
FROM per LEFT JOIN gaps USING (run_id)
WHERE coalesce(missing_epochs, 0) > 0 OR relogged_epochs > 0 OR copy_rows > 0
   OR invalid_epoch_rows > 0
