-- ROC AUC by the rank sum of the spoofed epochs.
WITH ranked AS (
    SELECT score_name, spoofed,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           avg(spoofed) OVER (PARTITION BY score_name ORDER BY score DESC) AS precision_here
    FROM (UNPIVOT {labelled_epochs} ON probability, recon_error, confidence INTO NAME score_name VALUE score)
    WINDOW rising AS (PARTITION BY score_name ORDER BY score)
)
SELECT score_name,
       (sum(mean_rank * spoofed) - sum(spoofed) * (sum(spoofed) + 1) / 2)
       / nullif(sum(spoofed) * sum(1 - spoofed), 0) AS roc_auc,
       CASE WHEN min(spoofed) = 0 THEN avg(precision_here) FILTER (spoofed = 1) END AS average_precision
FROM ranked
GROUP BY score_name
