-- Mean loss per full block of 2,000 resolved steps.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step ORDER BY logged_at DESC, loss DESC) AS rn FROM train_log
)
SELECT run_id, epoch, step // 2000 AS block, max(step) AS last_step, avg(loss) AS mean_loss
FROM r WHERE rn = 1 GROUP BY run_id, epoch, step // 2000 HAVING count(*) = 2000
