WITH t AS (
  SELECT code, sub_code, sub_category, horizon, ts_index,
         CASE WHEN y_target::VARCHAR ILIKE '%nan%' THEN NULL ELSE y_target END AS y,
         CASE WHEN weight::VARCHAR ILIKE '%nan%' THEN NULL ELSE weight END AS w
  FROM (SELECT DISTINCT ON (id) * FROM train_panel))
SELECT ts_index, count(*) AS n_rows,
       count(DISTINCT (coalesce(code, '<null>'), coalesce(sub_code, '<null>'), coalesce(sub_category, '<null>'),
                       coalesce(CAST(horizon AS VARCHAR), '<null>'))) AS n_series,
       sum(w) AS weight_sum,
       CASE WHEN sum(CASE WHEN y IS NOT NULL THEN w END) <> 0
            THEN sum(w * y) / sum(CASE WHEN y IS NOT NULL THEN w END) END AS wmean_target,
       stddev_samp(y) AS std_target
FROM t GROUP BY ts_index
