WITH m AS (SELECT DISTINCT ON (seq) * FROM target_feed)
SELECT CAST(timezone('UTC', published_at) AS DATE) AS day, count(*) AS n_messages, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE revision > 1) AS n_corrections, sum(weight) AS weight_sum
FROM m GROUP BY 1
