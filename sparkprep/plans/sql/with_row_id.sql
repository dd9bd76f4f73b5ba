-- Gapless ids from 0 in export order: exported_at with nulls last, then row_no.
SELECT row_no, row_number() OVER (ORDER BY exported_at ASC NULLS LAST, row_no) - 1 AS row_id FROM ledger_rows
