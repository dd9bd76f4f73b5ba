-- Missing checking takes the smallest finite checking value; infinities stay.
SELECT row_no,
  CASE WHEN checking IS NULL OR isnan(checking)
       THEN (SELECT min(checking) FROM ledger_rows WHERE isfinite(checking)) ELSE checking END AS checking
FROM ledger_rows
