-- Batches of eight per split over distinct pairs in pair_id order.
WITH d AS (SELECT DISTINCT pair_id, split FROM sentence_pairs),
p AS (SELECT pair_id, split, row_number() OVER (PARTITION BY split ORDER BY pair_id) - 1 AS pos FROM d)
SELECT pair_id, split, pos // 8 AS batch_id, CAST(pos % 8 AS INT) AS batch_pos FROM p
