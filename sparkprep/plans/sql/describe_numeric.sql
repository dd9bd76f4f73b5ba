-- Count, mean, sample deviation, min, linear quartiles and max over present values.
WITH v AS (
  SELECT 'checking' AS column_name, checking AS x FROM ledger_rows WHERE checking IS NOT NULL AND NOT isnan(checking)
  UNION ALL SELECT 'savings', savings FROM ledger_rows WHERE savings IS NOT NULL AND NOT isnan(savings)
  UNION ALL SELECT 'visits', CAST(visits AS DOUBLE) FROM ledger_rows WHERE visits IS NOT NULL
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY column_name
