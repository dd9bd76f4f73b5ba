-- Mean of logsumexp(logits) - logits[label] per run, epoch and dataset, labels in range.
WITH z AS (
  SELECT run_id, epoch, dataset, label, list_transform(logits, lambda x: CAST(x AS DOUBLE)) AS v
  FROM predictions WHERE logits IS NOT NULL AND label IS NOT NULL AND label >= 0 AND label < len(logits)
), m AS (SELECT *, list_max(v) AS mx FROM z)
SELECT run_id, epoch, dataset, count(*) AS n,
       avg(mx + ln(list_sum(list_transform(v, lambda x: exp(x - mx)))) - v[label + 1]) AS mean_loss
FROM m GROUP BY run_id, epoch, dataset
