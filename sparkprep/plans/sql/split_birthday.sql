-- Month, day and year by '-' when present, else by fixed positions 2 and 4.
SELECT row_no,
  CASE WHEN contains(birthday, '-') THEN str_split(birthday, '-')[1] ELSE substr(birthday, 1, 2) END AS month,
  CASE WHEN contains(birthday, '-') THEN str_split(birthday, '-')[2] ELSE substr(birthday, 3, 2) END AS day,
  CASE WHEN contains(birthday, '-') THEN str_split(birthday, '-')[3] ELSE substr(birthday, 5) END AS year
FROM ledger_rows
