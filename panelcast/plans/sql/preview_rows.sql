SELECT * FROM (
  SELECT row_number() OVER (ORDER BY code ASC NULLS LAST, sub_code ASC NULLS LAST, sub_category ASC NULLS LAST,
                                     horizon ASC NULLS LAST, ts_index ASC NULLS LAST, id) AS position,
         id, code, sub_code, sub_category, horizon, ts_index, y_target, weight
  FROM (SELECT DISTINCT ON (id) * FROM train_panel))
WHERE position <= 5
