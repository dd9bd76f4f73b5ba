-- checking and savings as long rows of account type and amount, missing amounts kept.
SELECT row_no, account, 'checking' AS account_type, checking AS amount FROM ledger_rows
UNION ALL SELECT row_no, account, 'savings', savings FROM ledger_rows
