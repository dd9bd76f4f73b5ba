-- Rows with no null in any column and no NaN in a double column.
SELECT row_no FROM ledger_rows
WHERE account IS NOT NULL AND checking IS NOT NULL AND NOT isnan(checking) AND savings IS NOT NULL AND NOT isnan(savings)
  AND unit_price IS NOT NULL AND weight IS NOT NULL AND website IS NOT NULL AND birthday IS NOT NULL AND segment IS NOT NULL
  AND sku_code IS NOT NULL AND notes IS NOT NULL AND visits IS NOT NULL AND active IS NOT NULL AND exported_at IS NOT NULL
