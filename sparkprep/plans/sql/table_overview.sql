-- Columns of the image table with row and column counts, per split and overall.
WITH c AS (
  SELECT * FROM (VALUES ('image_id', 0, 'bigint'), ('split', 1, 'string'), ('label', 2, 'int'), ('height', 3, 'int'),
    ('width', 4, 'int'), ('channels', 5, 'int'), ('pixels', 6, 'binary'), ('taken_at', 7, 'timestamp_ntz'))
  AS t(column_name, col_pos, data_type)
), n AS (
  SELECT split, count(*) AS n_rows FROM images GROUP BY split
  UNION ALL SELECT NULL, count(*) FROM images
)
SELECT n.split, c.column_name, c.col_pos, c.data_type, n.n_rows, 8 AS n_cols FROM n, c
