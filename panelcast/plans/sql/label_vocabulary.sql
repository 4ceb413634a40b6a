WITH v AS (
  SELECT 'code' AS column_name, coalesce(code, 'None') AS value FROM train_panel
  UNION SELECT 'code', coalesce(code, 'None') FROM test_panel
  UNION SELECT 'sub_code', coalesce(sub_code, 'None') FROM train_panel
  UNION SELECT 'sub_code', coalesce(sub_code, 'None') FROM test_panel
  UNION SELECT 'sub_category', coalesce(sub_category, 'None') FROM train_panel
  UNION SELECT 'sub_category', coalesce(sub_category, 'None') FROM test_panel)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS label FROM v
