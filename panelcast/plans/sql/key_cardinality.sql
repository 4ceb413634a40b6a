SELECT 'code' AS column_name, count(DISTINCT code) AS n_distinct FROM train_panel
UNION ALL SELECT 'sub_code', count(DISTINCT sub_code) FROM train_panel
UNION ALL SELECT 'sub_category', count(DISTINCT sub_category) FROM train_panel
UNION ALL SELECT 'horizon', count(DISTINCT horizon) FROM train_panel
