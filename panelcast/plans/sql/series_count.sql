SELECT count(*) AS n_series FROM (
  SELECT DISTINCT code, sub_code, sub_category, horizon FROM train_panel
  WHERE code IS NOT NULL AND sub_code IS NOT NULL AND sub_category IS NOT NULL AND horizon IS NOT NULL)
