WITH t AS (
  SELECT sub_category, horizon,
         CASE WHEN y_target::VARCHAR ILIKE '%nan%' THEN NULL ELSE y_target END AS y,
         CASE WHEN weight::VARCHAR ILIKE '%nan%' THEN NULL ELSE weight END AS w
  FROM (SELECT DISTINCT ON (id) * FROM train_panel)),
g AS (
  SELECT sub_category, horizon, count(*) AS n_rows, sum(w) AS weight_sum,
         CASE WHEN sum(w) <> 0 THEN sum(w * y) / sum(w) END AS wmean, min(y) AS min_target, max(y) AS max_target
  FROM t WHERE y IS NOT NULL GROUP BY sub_category, horizon)
SELECT g.sub_category, g.horizon, g.n_rows, g.weight_sum, g.wmean,
       CASE WHEN g.weight_sum <> 0 THEN sqrt((SELECT sum(t.w * (t.y - g.wmean) ^ 2) FROM t
            WHERE t.y IS NOT NULL AND t.sub_category IS NOT DISTINCT FROM g.sub_category AND t.horizon = g.horizon)
            / g.weight_sum) END AS wstd,
       g.min_target, g.max_target
FROM g
