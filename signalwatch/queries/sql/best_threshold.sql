SELECT coalesce(first(threshold ORDER BY f1 DESC, step), 0.5) AS threshold, coalesce(max(f1), 0) AS f1
FROM {threshold_sweep}
WHERE f1 > 0
