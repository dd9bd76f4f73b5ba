-- First run of ASCII digits in weight, as a double.
SELECT row_no, weight, TRY_CAST(nullif(regexp_extract(weight, '[0-9]+', 0), '') AS DOUBLE) AS weight_num FROM ledger_rows
