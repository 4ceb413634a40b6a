WITH t AS (
  SELECT *, concat_ws('_', coalesce(code, 'None'), coalesce(sub_code, 'None'), coalesce(sub_category, 'None'),
                      coalesce(CAST(horizon AS VARCHAR), 'None')) AS group_id
  FROM (SELECT DISTINCT ON (id) * FROM train_panel)),
firsts AS (SELECT DISTINCT group_id FROM t ORDER BY group_id LIMIT 10)
SELECT id, group_id, ts_index, CASE WHEN y_target::VARCHAR ILIKE '%nan%' THEN NULL ELSE y_target END AS y_target
FROM t WHERE group_id IN (SELECT group_id FROM firsts)
