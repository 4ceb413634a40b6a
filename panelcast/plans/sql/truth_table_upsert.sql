WITH m AS (SELECT DISTINCT ON (seq) * FROM target_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY revision DESC, published_at DESC, seq DESC) AS r,
         count(*) OVER (PARTITION BY id) AS n_messages
  FROM m)
SELECT id, seq, ts_index, y_target, weight, revision, published_at, n_messages FROM ranked WHERE r = 1
