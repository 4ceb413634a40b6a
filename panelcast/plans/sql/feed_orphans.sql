SELECT id, 'unpublished' AS kind FROM (SELECT DISTINCT id FROM test_panel) WHERE id NOT IN (SELECT id FROM target_feed)
UNION ALL
SELECT id, 'orphan' FROM (SELECT DISTINCT id FROM target_feed) WHERE id NOT IN (SELECT id FROM test_panel)
