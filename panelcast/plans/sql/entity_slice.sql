WITH t AS (SELECT DISTINCT ON (id) * FROM train_panel),
first AS (
  SELECT code, sub_code FROM t
  ORDER BY code ASC NULLS LAST, sub_code ASC NULLS LAST, sub_category ASC NULLS LAST, horizon ASC NULLS LAST,
           ts_index ASC NULLS LAST, id LIMIT 1)
SELECT t.id, t.sub_category, t.horizon, t.ts_index,
       CASE WHEN t.y_target::VARCHAR ILIKE '%nan%' THEN NULL ELSE t.y_target END AS y_target
FROM t JOIN first f ON t.code = f.code AND t.sub_code = f.sub_code
