-- Rows, distinct row values (ignoring row_no; null equals null) and repeats.
WITH g AS (
  SELECT count(*) AS n FROM ledger_rows
  GROUP BY account, checking, savings, unit_price, weight, website, birthday, segment, sku_code, notes, visits, active, exported_at
)
SELECT CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n) - count(*) AS BIGINT) AS n_repeats FROM g
