WITH tr AS (
  SELECT DISTINCT ON (id) * FROM train_panel
), te AS (
  SELECT DISTINCT ON (id) * FROM test_panel
), ok AS (
  SELECT id FROM tr WHERE COALESCE(COLUMNS('^feature_')::VARCHAR NOT ILIKE '%nan%', false)
), st AS (
  SELECT id, code, sub_code, sub_category, horizon, ts_index,
         CASE WHEN y_target::VARCHAR ILIKE '%nan%' THEN NULL ELSE y_target END AS y_target,
         CASE WHEN weight::VARCHAR ILIKE '%nan%' THEN NULL ELSE weight END AS weight,
         0 AS is_test FROM tr
  UNION ALL BY NAME
  SELECT id, code, sub_code, sub_category, horizon, ts_index, NULL::DOUBLE AS y_target, NULL::DOUBLE AS weight,
         1 AS is_test FROM te
), w AS (
  SELECT *,
    concat_ws('_', coalesce(code,'None'), coalesce(sub_code,'None'), coalesce(sub_category,'None'), coalesce(CAST(horizon AS VARCHAR),'None')) AS group_id,
    lag(y_target, 1) OVER s AS lag_1, lag(y_target, 2) OVER s AS lag_2, lag(y_target, 3) OVER s AS lag_3,
    lag(y_target, 7) OVER s AS lag_7, lag(y_target, 14) OVER s AS lag_14, lag(y_target, 30) OVER s AS lag_30,
    CASE WHEN count(y_target) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(y_target) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
    CASE WHEN count(y_target) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN stddev_samp(y_target) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_std_7,
    CASE WHEN count(y_target) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN avg(y_target) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS rolling_mean_14,
    CASE WHEN count(y_target) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN stddev_samp(y_target) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS rolling_std_14,
    CASE WHEN count(y_target) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(y_target) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_mean_30,
    CASE WHEN count(y_target) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN stddev_samp(y_target) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_std_30,
    CAST(ts_index AS BIGINT) AS time, CAST(ts_index AS BIGINT) * CAST(ts_index AS BIGINT) AS time_sq
  FROM st
  WINDOW s AS (PARTITION BY code, sub_code, sub_category, horizon ORDER BY ts_index, is_test, id)
), cm AS (
  SELECT a.id,
    (SELECT avg(b.y_target) FROM st b WHERE b.sub_category = a.sub_category AND b.ts_index < a.ts_index) AS category_mean,
    (SELECT avg(b.y_target) FROM st b WHERE b.code = a.code AND b.ts_index < a.ts_index) AS code_mean
  FROM st a
), f AS (
  SELECT w.*, cm.category_mean, cm.code_mean FROM w JOIN cm USING (id)
)
SELECT id, code, sub_code, sub_category, horizon, ts_index, y_target, weight, group_id,
  lag_1, lag_2, lag_3, lag_7, lag_14, lag_30, rolling_mean_7, rolling_std_7, rolling_mean_14, rolling_std_14,
  rolling_mean_30, rolling_std_30, time, time_sq, category_mean, code_mean, is_test
FROM (SELECT * FROM f WHERE is_test = 1 OR id IN (SELECT id FROM ok)) g
WHERE is_test = 1 OR COLUMNS(*) IS NOT NULL
