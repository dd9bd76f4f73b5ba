-- Present and missing savings per exact segment text; null segments left out.
SELECT segment,
       count(*) FILTER (WHERE savings IS NOT NULL AND NOT isnan(savings)) AS n_present,
       count(*) FILTER (WHERE savings IS NULL OR isnan(savings)) AS n_missing
FROM ledger_rows WHERE segment IS NOT NULL GROUP BY segment
