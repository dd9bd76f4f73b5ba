-- One leading http:// or https:// removed, in any letter case.
SELECT row_no, regexp_replace(website, '^[hH][tT][tT][pP][sS]?://', '') AS website FROM ledger_rows
