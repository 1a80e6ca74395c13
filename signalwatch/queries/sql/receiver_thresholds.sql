WITH sweep AS (
    SELECT receiver_id, threshold, count(*) AS n_epochs, count(*) FILTER (spoofed = 1) AS positives,
           2 * count(*) FILTER (spoofed = 1 AND confidence >= threshold)
           / greatest(positives + count(*) FILTER (confidence >= threshold), 1) AS f1
    FROM {threshold_trials} GROUP BY receiver_id, threshold
)
SELECT receiver_id, n_epochs, positives,
       coalesce(first(threshold ORDER BY f1 DESC, threshold) FILTER (f1 > 0), 0.5) AS threshold,
       max(f1) AS f1,
       max(f1) FILTER (threshold = (SELECT threshold FROM {best_threshold})) AS fleet_f1
FROM sweep
GROUP BY receiver_id, n_epochs, positives
