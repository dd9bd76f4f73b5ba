-- Missing share per ledger column and whether it exceeds one half.
SELECT column_name, rate, rate > 0.5 AS high FROM (VALUES
  ('row_no', (SELECT count(*) FILTER (WHERE row_no IS NULL) / count(*) FROM ledger_rows)),
  ('account', (SELECT count(*) FILTER (WHERE account IS NULL) / count(*) FROM ledger_rows)),
  ('checking', (SELECT count(*) FILTER (WHERE checking IS NULL OR isnan(checking)) / count(*) FROM ledger_rows)),
  ('savings', (SELECT count(*) FILTER (WHERE savings IS NULL OR isnan(savings)) / count(*) FROM ledger_rows)),
  ('unit_price', (SELECT count(*) FILTER (WHERE unit_price IS NULL) / count(*) FROM ledger_rows)),
  ('weight', (SELECT count(*) FILTER (WHERE weight IS NULL) / count(*) FROM ledger_rows)),
  ('website', (SELECT count(*) FILTER (WHERE website IS NULL) / count(*) FROM ledger_rows)),
  ('birthday', (SELECT count(*) FILTER (WHERE birthday IS NULL) / count(*) FROM ledger_rows)),
  ('segment', (SELECT count(*) FILTER (WHERE segment IS NULL) / count(*) FROM ledger_rows)),
  ('sku_code', (SELECT count(*) FILTER (WHERE sku_code IS NULL) / count(*) FROM ledger_rows)),
  ('notes', (SELECT count(*) FILTER (WHERE notes IS NULL) / count(*) FROM ledger_rows)),
  ('visits', (SELECT count(*) FILTER (WHERE visits IS NULL) / count(*) FROM ledger_rows)),
  ('active', (SELECT count(*) FILTER (WHERE active IS NULL) / count(*) FROM ledger_rows)),
  ('exported_at', (SELECT count(*) FILTER (WHERE exported_at IS NULL) / count(*) FROM ledger_rows))
) AS t(column_name, rate)
