-- segment -> 'Unknown', savings -> 0, visits -> the smallest observed visits.
SELECT row_no,
  coalesce(segment, 'Unknown') AS segment,
  CASE WHEN savings IS NULL OR isnan(savings) THEN 0.0 ELSE savings END AS savings,
  coalesce(visits, (SELECT min(visits) FROM ledger_rows)) AS visits
FROM ledger_rows
