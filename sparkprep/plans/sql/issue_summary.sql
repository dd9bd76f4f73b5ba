-- Ledger issues counted by column and cause: the eight quality rules over every row.
WITH dup AS (
  SELECT count(*) AS n FROM (
    SELECT row_number() OVER (PARTITION BY account, checking, savings, unit_price, weight, website, birthday, segment, sku_code, notes, visits, active, exported_at ORDER BY row_no) AS rn FROM ledger_rows
  ) WHERE rn > 1
),
total AS (SELECT count(*) AS n FROM ledger_rows),
fences AS (
  SELECT quantile_cont(CASE WHEN isnan(checking) THEN NULL ELSE checking END, 0.25) AS checking_q1, quantile_cont(CASE WHEN isnan(checking) THEN NULL ELSE checking END, 0.75) AS checking_q3,
         quantile_cont(CASE WHEN isnan(savings) THEN NULL ELSE savings END, 0.25) AS savings_q1, quantile_cont(CASE WHEN isnan(savings) THEN NULL ELSE savings END, 0.75) AS savings_q3,
         quantile_cont(CAST(visits AS DOUBLE), 0.25) AS visits_q1, quantile_cont(CAST(visits AS DOUBLE), 0.75) AS visits_q3
  FROM ledger_rows
),
counts AS (
  SELECT '__ROW__' AS col, 'duplicate row' AS cause, 1 AS rule_order, (SELECT n FROM dup) AS n_issues
  UNION ALL SELECT 'account', CASE WHEN count(*) FILTER (WHERE account IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE account IS NULL) FROM ledger_rows
  UNION ALL SELECT 'checking', CASE WHEN count(*) FILTER (WHERE (checking IS NULL OR isnan(checking))) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE (checking IS NULL OR isnan(checking))) FROM ledger_rows
  UNION ALL SELECT 'savings', CASE WHEN count(*) FILTER (WHERE (savings IS NULL OR isnan(savings))) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE (savings IS NULL OR isnan(savings))) FROM ledger_rows
  UNION ALL SELECT 'unit_price', CASE WHEN count(*) FILTER (WHERE unit_price IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE unit_price IS NULL) FROM ledger_rows
  UNION ALL SELECT 'weight', CASE WHEN count(*) FILTER (WHERE weight IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE weight IS NULL) FROM ledger_rows
  UNION ALL SELECT 'website', CASE WHEN count(*) FILTER (WHERE website IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE website IS NULL) FROM ledger_rows
  UNION ALL SELECT 'birthday', CASE WHEN count(*) FILTER (WHERE birthday IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE birthday IS NULL) FROM ledger_rows
  UNION ALL SELECT 'segment', CASE WHEN count(*) FILTER (WHERE segment IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE segment IS NULL) FROM ledger_rows
  UNION ALL SELECT 'sku_code', CASE WHEN count(*) FILTER (WHERE sku_code IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE sku_code IS NULL) FROM ledger_rows
  UNION ALL SELECT 'notes', CASE WHEN count(*) FILTER (WHERE notes IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE notes IS NULL) FROM ledger_rows
  UNION ALL SELECT 'visits', CASE WHEN count(*) FILTER (WHERE visits IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE visits IS NULL) FROM ledger_rows
  UNION ALL SELECT 'active', CASE WHEN count(*) FILTER (WHERE active IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE active IS NULL) FROM ledger_rows
  UNION ALL SELECT 'exported_at', CASE WHEN count(*) FILTER (WHERE exported_at IS NULL) > 0.5 * (SELECT n FROM total) THEN 'missing (>50%)' ELSE 'missing' END, 2, count(*) FILTER (WHERE exported_at IS NULL) FROM ledger_rows
  UNION ALL SELECT 'checking', '±inf', 3, count(*) FILTER (WHERE isinf(checking)) FROM ledger_rows
  UNION ALL SELECT 'savings', '±inf', 3, count(*) FILTER (WHERE isinf(savings)) FROM ledger_rows
  UNION ALL SELECT 'checking', 'negative value', 4, count(*) FILTER (WHERE CASE WHEN isnan(checking) THEN NULL ELSE checking END < 0) FROM ledger_rows
  UNION ALL SELECT 'savings', 'negative value', 4, count(*) FILTER (WHERE CASE WHEN isnan(savings) THEN NULL ELSE savings END < 0) FROM ledger_rows
  UNION ALL SELECT 'visits', 'negative value', 4, count(*) FILTER (WHERE CAST(visits AS DOUBLE) < 0) FROM ledger_rows
  UNION ALL SELECT 'checking', 'outlier', 5, count(*) FILTER (WHERE CASE WHEN isnan(l.checking) THEN NULL ELSE l.checking END < f.checking_q1 - 1.5 * (f.checking_q3 - f.checking_q1) OR CASE WHEN isnan(l.checking) THEN NULL ELSE l.checking END > f.checking_q3 + 1.5 * (f.checking_q3 - f.checking_q1)) FROM ledger_rows l, fences f
  UNION ALL SELECT 'savings', 'outlier', 5, count(*) FILTER (WHERE CASE WHEN isnan(l.savings) THEN NULL ELSE l.savings END < f.savings_q1 - 1.5 * (f.savings_q3 - f.savings_q1) OR CASE WHEN isnan(l.savings) THEN NULL ELSE l.savings END > f.savings_q3 + 1.5 * (f.savings_q3 - f.savings_q1)) FROM ledger_rows l, fences f
  UNION ALL SELECT 'visits', 'outlier', 5, count(*) FILTER (WHERE CAST(l.visits AS DOUBLE) < f.visits_q1 - 1.5 * (f.visits_q3 - f.visits_q1) OR CAST(l.visits AS DOUBLE) > f.visits_q3 + 1.5 * (f.visits_q3 - f.visits_q1)) FROM ledger_rows l, fences f
  UNION ALL SELECT 'account', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(account, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'unit_price', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(unit_price, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'weight', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(weight, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'website', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(website, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'birthday', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(birthday, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'segment', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(segment, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'sku_code', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(sku_code, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'notes', 'currency string', 6, count(*) FILTER (WHERE regexp_full_match(notes, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'account', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(account, '[0-9]') AND NOT regexp_full_match(account, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'unit_price', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(unit_price, '[0-9]') AND NOT regexp_full_match(unit_price, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'weight', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(weight, '[0-9]') AND NOT regexp_full_match(weight, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'website', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(website, '[0-9]') AND NOT regexp_full_match(website, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'birthday', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(birthday, '[0-9]') AND NOT regexp_full_match(birthday, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'segment', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(segment, '[0-9]') AND NOT regexp_full_match(segment, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'sku_code', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(sku_code, '[0-9]') AND NOT regexp_full_match(sku_code, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'notes', 'mixed string&number', 7, count(*) FILTER (WHERE regexp_matches(notes, '[0-9]') AND NOT regexp_full_match(notes, '\$[0-9,]+(\.[0-9]+)?')) FROM ledger_rows
  UNION ALL SELECT 'account', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(account, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'unit_price', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(unit_price, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'weight', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(weight, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'website', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(website, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'birthday', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(birthday, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'segment', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(segment, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'sku_code', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(sku_code, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
  UNION ALL SELECT 'notes', 'URL prefix', 8, count(*) FILTER (WHERE regexp_matches(notes, '^[hH][tT][tT][pP][sS]?://')) FROM ledger_rows
)
SELECT col, cause, rule_order, n_issues FROM counts WHERE n_issues > 0
