-- Class labels to 0..k-1 by sorted value; null stays null.
WITH l AS (SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INT) AS label FROM (SELECT DISTINCT class FROM specimens WHERE class IS NOT NULL))
SELECT s.specimen_id, l.label FROM specimens s LEFT JOIN l ON l.class = s.class
