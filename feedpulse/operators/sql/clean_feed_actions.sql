-- Distinct feed rows whose action is exactly 'view' or 'like'.
SELECT DISTINCT * FROM feed_actions WHERE action IN ('view', 'like')
