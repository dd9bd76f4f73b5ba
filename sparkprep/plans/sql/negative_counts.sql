-- Values strictly below zero per numeric ledger column, listing columns with some.
SELECT * FROM (
  SELECT 'checking' AS column_name, count(*) FILTER (WHERE checking < 0 AND NOT isnan(checking)) AS n_negative FROM ledger_rows
  UNION ALL SELECT 'savings', count(*) FILTER (WHERE savings < 0 AND NOT isnan(savings)) FROM ledger_rows
  UNION ALL SELECT 'visits', count(*) FILTER (WHERE visits < 0) FROM ledger_rows
) WHERE n_negative > 0
