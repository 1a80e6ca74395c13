WITH classes AS (
    SELECT entry, hits / greatest(hits + false_calls, 1) AS precision_value,
           hits / greatest(hits + misses, 1) AS recall_value,
           2 * hits / greatest(2 * hits + false_calls + misses, 1) AS f1, hits + misses AS support, hits
    FROM (SELECT unnest(['Genuine', 'Spoofed']) AS entry, unnest([tn, tp]) AS hits,
                 unnest([fn, fp]) AS false_calls, unnest([fp, fn]) AS misses
          FROM {confusion_matrix})
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_value), avg(recall_value), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('_value$|^f1$') * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
