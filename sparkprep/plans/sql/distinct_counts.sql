-- Distinct present values per ledger column (NaN counts as missing).
SELECT * FROM (VALUES
  ('row_no', 0, (SELECT count(DISTINCT row_no) FROM ledger_rows)),
  ('account', 1, (SELECT count(DISTINCT account) FROM ledger_rows)),
  ('checking', 2, (SELECT count(DISTINCT checking) FROM ledger_rows WHERE NOT isnan(checking))),
  ('savings', 3, (SELECT count(DISTINCT savings) FROM ledger_rows WHERE NOT isnan(savings))),
  ('unit_price', 4, (SELECT count(DISTINCT unit_price) FROM ledger_rows)),
  ('weight', 5, (SELECT count(DISTINCT weight) FROM ledger_rows)),
  ('website', 6, (SELECT count(DISTINCT website) FROM ledger_rows)),
  ('birthday', 7, (SELECT count(DISTINCT birthday) FROM ledger_rows)),
  ('segment', 8, (SELECT count(DISTINCT segment) FROM ledger_rows)),
  ('sku_code', 9, (SELECT count(DISTINCT sku_code) FROM ledger_rows)),
  ('notes', 10, (SELECT count(DISTINCT notes) FROM ledger_rows)),
  ('visits', 11, (SELECT count(DISTINCT visits) FROM ledger_rows)),
  ('active', 12, (SELECT count(DISTINCT active) FROM ledger_rows)),
  ('exported_at', 13, (SELECT count(DISTINCT exported_at) FROM ledger_rows))
) AS t(column_name, col_pos, n_distinct)
