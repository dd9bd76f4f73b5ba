-- Rows beyond the IQR fences in at least one numeric column, with how many columns.
WITH q AS (
  SELECT
    quantile_cont(checking, 0.25) FILTER (WHERE NOT isnan(checking)) AS c1, quantile_cont(checking, 0.75) FILTER (WHERE NOT isnan(checking)) AS c3,
    quantile_cont(savings, 0.25) FILTER (WHERE NOT isnan(savings)) AS s1, quantile_cont(savings, 0.75) FILTER (WHERE NOT isnan(savings)) AS s3,
    quantile_cont(CAST(visits AS DOUBLE), 0.25) AS v1, quantile_cont(CAST(visits AS DOUBLE), 0.75) AS v3
  FROM ledger_rows
), flags AS (
  SELECT l.row_no, l.checking, l.savings, l.visits,
    CAST(coalesce(NOT isnan(l.checking) AND (l.checking < q.c1 - 1.5 * (q.c3 - q.c1) OR l.checking > q.c3 + 1.5 * (q.c3 - q.c1)), false) AS INT)
    + CAST(coalesce(NOT isnan(l.savings) AND (l.savings < q.s1 - 1.5 * (q.s3 - q.s1) OR l.savings > q.s3 + 1.5 * (q.s3 - q.s1)), false) AS INT)
    + CAST(coalesce(l.visits < q.v1 - 1.5 * (q.v3 - q.v1) OR l.visits > q.v3 + 1.5 * (q.v3 - q.v1), false) AS INT) AS n_columns
  FROM ledger_rows l, q
)
SELECT row_no, n_columns, checking, savings, visits FROM flags WHERE n_columns > 0
