-- unit_price with every character but digits, '.' and '-' deleted, parsed as a number.
SELECT row_no, TRY_CAST(nullif(regexp_replace(unit_price, '[^0-9.\-]', '', 'g'), '') AS DOUBLE) AS unit_price FROM ledger_rows
