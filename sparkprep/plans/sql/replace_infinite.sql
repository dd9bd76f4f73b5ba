-- +inf and -inf become null in the double columns; NaN stays.
SELECT row_no,
  CASE WHEN isinf(checking) THEN NULL ELSE checking END AS checking,
  CASE WHEN isinf(savings) THEN NULL ELSE savings END AS savings
FROM ledger_rows
