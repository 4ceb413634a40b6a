SELECT code, count(*) AS n_rows, count(*) / (SELECT count(*) FROM train_panel) AS share,
       row_number() OVER (ORDER BY count(*) DESC, code) AS rank
FROM train_panel GROUP BY code
