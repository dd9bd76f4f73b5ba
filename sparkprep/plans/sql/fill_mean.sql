-- Infinities and NaN become missing, then numeric gaps take the column mean.
WITH c AS (
  SELECT row_no,
    CASE WHEN isinf(checking) OR isnan(checking) THEN NULL ELSE checking END AS checking,
    CASE WHEN isinf(savings) OR isnan(savings) THEN NULL ELSE savings END AS savings,
    CAST(visits AS DOUBLE) AS visits
  FROM ledger_rows
)
SELECT row_no,
  coalesce(checking, (SELECT avg(checking) FROM c)) AS checking,
  coalesce(savings, (SELECT avg(savings) FROM c)) AS savings,
  coalesce(visits, (SELECT avg(visits) FROM c)) AS visits
FROM c
