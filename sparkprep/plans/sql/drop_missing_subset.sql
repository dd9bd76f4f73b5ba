-- Rows with an account and a present checking value.
SELECT row_no FROM ledger_rows WHERE account IS NOT NULL AND checking IS NOT NULL AND NOT isnan(checking)
