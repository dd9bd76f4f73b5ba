-- IQR fences from linear quartiles of present values and the outliers beyond them.
WITH v AS (
  SELECT 'checking' AS column_name, checking AS x FROM ledger_rows WHERE checking IS NOT NULL AND NOT isnan(checking)
  UNION ALL SELECT 'savings', savings FROM ledger_rows WHERE savings IS NOT NULL AND NOT isnan(savings)
  UNION ALL SELECT 'visits', CAST(visits AS DOUBLE) FROM ledger_rows WHERE visits IS NOT NULL
), q AS (
  SELECT column_name, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v GROUP BY column_name
), f AS (
  SELECT column_name, q25, q75, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi FROM q
)
SELECT f.column_name, f.q25, f.q75, f.lo, f.hi, count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n_outliers
FROM f JOIN v USING (column_name)
GROUP BY f.column_name, f.q25, f.q75, f.lo, f.hi
HAVING count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) > 0
