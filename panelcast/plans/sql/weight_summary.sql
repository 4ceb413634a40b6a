WITH w AS (SELECT weight AS w FROM (SELECT DISTINCT ON (id) * FROM train_panel)
           WHERE weight IS NOT NULL AND NOT (weight::VARCHAR ILIKE '%nan%')),
r AS (SELECT w, row_number() OVER (ORDER BY w DESC) AS pos FROM w),
s AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE w = 0) AS n_zero, sum(w) AS weight_sum,
             min(w) AS min_weight, max(w) AS max_weight, median(w) AS median_weight FROM w)
SELECT n_rows, n_zero, weight_sum, min_weight, max_weight, median_weight,
       CASE WHEN weight_sum <> 0 THEN (SELECT sum(w) FROM r WHERE pos <= ceil(s.n_rows / 100)) / weight_sum END AS share_top1pct
FROM s
