WITH v AS (SELECT y_target AS y FROM train_panel WHERE y_target IS NOT NULL AND NOT (y_target::VARCHAR ILIKE '%nan%')),
b AS (SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi, count(*) AS n FROM v),
c AS (SELECT least(floor((y - lo) * 100 / (hi - lo)), 99) AS bin, count(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + r.bin * (hi - lo) / 100 AS lower, lo + (r.bin + 1) * (hi - lo) / 100 AS upper,
       coalesce(c.n, 0) AS n_values
FROM range(100) r(bin) CROSS JOIN b LEFT JOIN c ON c.bin = r.bin
WHERE b.n > 0
