-- Accuracy and F1 of class 1 per run and epoch for sentence-pair predictions.
WITH p AS (
  SELECT run_id, epoch, label,
    list_position(list_transform(logits, lambda x: CASE WHEN isnan(x) THEN 'Infinity'::DOUBLE ELSE x END),
                  list_max(list_transform(logits, lambda x: CASE WHEN isnan(x) THEN 'Infinity'::DOUBLE ELSE x END))) - 1 AS pred
  FROM predictions WHERE dataset = 'sentence_pairs' AND logits IS NOT NULL AND label IS NOT NULL
), c AS (
  SELECT run_id, epoch, count(*) AS n, count(*) FILTER (WHERE pred = label) AS ok,
         count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE pred = 1 AND label <> 1) AS fp,
         count(*) FILTER (WHERE pred <> 1 AND label = 1) AS fn
  FROM p GROUP BY run_id, epoch
)
SELECT run_id, epoch, n, ok / n AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
