-- Rows and labelled rows per split, repeats counted.
SELECT split, count(*) AS n_rows, count(label) AS n_labelled FROM sentence_pairs GROUP BY split
