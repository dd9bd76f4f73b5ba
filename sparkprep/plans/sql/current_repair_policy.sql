-- Latest decision per trimmed, lower-cased column name and exact cause.
WITH p AS (SELECT *, lower(trim(column_name)) AS col FROM repair_policy),
r AS (
  SELECT *, row_number() OVER (PARTITION BY col, cause ORDER BY decided_at DESC, policy_id DESC) AS rn,
         count(*) OVER (PARTITION BY col, cause) AS n_decisions
  FROM p
)
SELECT col AS column_name, cause, accept, decided_by, decided_at, policy_id, n_decisions FROM r WHERE rn = 1
