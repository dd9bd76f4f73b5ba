-- One row per step: the loss of the latest log line and the number of lines.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step ORDER BY logged_at DESC, loss DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, epoch, step) AS n_logged
  FROM train_log
)
SELECT run_id, epoch, step, loss, logged_at, n_logged FROM r WHERE rn = 1
