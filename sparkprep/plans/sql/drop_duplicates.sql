-- The first row of each group of identical rows, renumbered from 0 in row_no order.
WITH firsts AS (
  SELECT min(row_no) AS row_no FROM ledger_rows
  GROUP BY account, checking, savings, unit_price, weight, website, birthday, segment, sku_code, notes, visits, active, exported_at
)
SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS new_id FROM firsts
