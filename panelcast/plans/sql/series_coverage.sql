WITH s AS (
  SELECT code, sub_code, sub_category, horizon, 1 AS tr, 0 AS te FROM (SELECT DISTINCT ON (id) * FROM train_panel)
  UNION ALL
  SELECT code, sub_code, sub_category, horizon, 0, 1 FROM (SELECT DISTINCT ON (id) * FROM test_panel)),
per AS (SELECT code, sub_code, sub_category, horizon, sum(tr) AS ntr, sum(te) AS nte FROM s
        GROUP BY code, sub_code, sub_category, horizon)
SELECT CASE WHEN ntr > 0 AND nte > 0 THEN 'both' WHEN ntr > 0 THEN 'train_only' ELSE 'test_only' END AS coverage,
       count(*) AS n_series, CAST(sum(ntr) AS BIGINT) AS n_train_rows, CAST(sum(nte) AS BIGINT) AS n_test_rows
FROM per GROUP BY 1
