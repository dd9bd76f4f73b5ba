-- Correct, total and accuracy of argmax predictions (NaN above every number, first on ties).
WITH p AS (
  SELECT run_id, epoch, dataset, label,
    list_position(list_transform(logits, lambda x: CASE WHEN isnan(x) THEN 'Infinity'::DOUBLE ELSE x END),
                  list_max(list_transform(logits, lambda x: CASE WHEN isnan(x) THEN 'Infinity'::DOUBLE ELSE x END))) - 1 AS pred
  FROM predictions WHERE logits IS NOT NULL AND label IS NOT NULL
)
SELECT run_id, epoch, dataset, count(*) FILTER (WHERE pred = label) AS correct, count(*) AS total,
       count(*) FILTER (WHERE pred = label) / count(*) AS accuracy
FROM p GROUP BY run_id, epoch, dataset
