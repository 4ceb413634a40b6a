WITH st AS (
  SELECT code, sub_category, ts_index,
         CASE WHEN y_target::VARCHAR ILIKE '%nan%' THEN NULL ELSE y_target END AS y_target
  FROM (SELECT DISTINCT ON (id) * FROM train_panel)
  UNION ALL
  SELECT code, sub_category, ts_index, NULL::DOUBLE FROM (SELECT DISTINCT ON (id) * FROM test_panel)
), keys AS (
  SELECT DISTINCT 'code' AS by_column, code AS value, ts_index FROM st WHERE code IS NOT NULL
  UNION
  SELECT DISTINCT 'sub_category', sub_category, ts_index FROM st WHERE sub_category IS NOT NULL
)
SELECT k.by_column, k.value, k.ts_index,
  (SELECT count(s.y_target) FROM st s WHERE s.ts_index < k.ts_index AND
     ((k.by_column = 'code' AND s.code = k.value) OR (k.by_column = 'sub_category' AND s.sub_category = k.value))) AS prior_count,
  (SELECT avg(s.y_target) FROM st s WHERE s.ts_index < k.ts_index AND
     ((k.by_column = 'code' AND s.code = k.value) OR (k.by_column = 'sub_category' AND s.sub_category = k.value))) AS prior_mean
FROM keys k
