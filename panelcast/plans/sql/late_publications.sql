WITH m AS (SELECT DISTINCT ON (seq) * FROM target_feed WHERE revision = 1),
f AS (SELECT DISTINCT ON (id) id, ts_index, published_at FROM m ORDER BY id, published_at, seq),
s AS (SELECT f.*, t.code, t.sub_code, t.sub_category, t.horizon
      FROM f JOIN (SELECT DISTINCT ON (id) * FROM test_panel) t ON t.id = f.id)
SELECT a.id, a.ts_index, a.published_at, count(*) AS overtaken_by,
       CAST(floor((epoch_us(a.published_at) - epoch_us(min(b.published_at))) / 1000000) AS BIGINT) AS delay_seconds
FROM s a JOIN s b
  ON a.code IS NOT DISTINCT FROM b.code AND a.sub_code IS NOT DISTINCT FROM b.sub_code
 AND a.sub_category IS NOT DISTINCT FROM b.sub_category AND a.horizon IS NOT DISTINCT FROM b.horizon
 AND b.ts_index > a.ts_index AND b.published_at < a.published_at
GROUP BY a.id, a.ts_index, a.published_at
