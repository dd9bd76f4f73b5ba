-- Missing cells per ledger column: null, or NaN in the double columns.
SELECT * FROM (VALUES
  ('row_no', 0, (SELECT count(*) FILTER (WHERE row_no IS NULL) FROM ledger_rows)),
  ('account', 1, (SELECT count(*) FILTER (WHERE account IS NULL) FROM ledger_rows)),
  ('checking', 2, (SELECT count(*) FILTER (WHERE checking IS NULL OR isnan(checking)) FROM ledger_rows)),
  ('savings', 3, (SELECT count(*) FILTER (WHERE savings IS NULL OR isnan(savings)) FROM ledger_rows)),
  ('unit_price', 4, (SELECT count(*) FILTER (WHERE unit_price IS NULL) FROM ledger_rows)),
  ('weight', 5, (SELECT count(*) FILTER (WHERE weight IS NULL) FROM ledger_rows)),
  ('website', 6, (SELECT count(*) FILTER (WHERE website IS NULL) FROM ledger_rows)),
  ('birthday', 7, (SELECT count(*) FILTER (WHERE birthday IS NULL) FROM ledger_rows)),
  ('segment', 8, (SELECT count(*) FILTER (WHERE segment IS NULL) FROM ledger_rows)),
  ('sku_code', 9, (SELECT count(*) FILTER (WHERE sku_code IS NULL) FROM ledger_rows)),
  ('notes', 10, (SELECT count(*) FILTER (WHERE notes IS NULL) FROM ledger_rows)),
  ('visits', 11, (SELECT count(*) FILTER (WHERE visits IS NULL) FROM ledger_rows)),
  ('active', 12, (SELECT count(*) FILTER (WHERE active IS NULL) FROM ledger_rows)),
  ('exported_at', 13, (SELECT count(*) FILTER (WHERE exported_at IS NULL) FROM ledger_rows))
) AS t(column_name, col_pos, n_missing)
