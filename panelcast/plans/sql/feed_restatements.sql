WITH m AS (SELECT DISTINCT ON (seq) * FROM target_feed),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY revision, published_at, seq) AS r FROM m),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY revision DESC, published_at DESC, seq DESC) AS r FROM m),
n AS (SELECT id, count(DISTINCT revision) AS n_revisions FROM m GROUP BY id HAVING count(DISTINCT revision) > 1)
SELECT n.id, n.n_revisions, f.y_target AS first_y, l.y_target AS final_y, l.y_target - f.y_target AS y_change,
       f.published_at AS first_published_at, l.published_at AS final_published_at
FROM n JOIN f ON f.id = n.id AND f.r = 1 JOIN l ON l.id = n.id AND l.r = 1
