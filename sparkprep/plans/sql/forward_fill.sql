-- Last present checking carried forward per trimmed, lower-cased account in export order.
SELECT row_no,
  coalesce(CASE WHEN isnan(checking) THEN NULL ELSE checking END,
           last_value(CASE WHEN isnan(checking) THEN NULL ELSE checking END IGNORE NULLS) OVER (
             PARTITION BY lower(trim(account)) ORDER BY exported_at ASC NULLS FIRST, row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS checking
FROM ledger_rows
