-- checking kept where finite and at least 0, else missing.
SELECT row_no, CASE WHEN isfinite(checking) AND checking >= 0 THEN checking END AS checking FROM ledger_rows
