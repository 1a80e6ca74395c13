SELECT fold, count(*) AS n_epochs, count(*) FILTER (spoofed = 1) AS positives,
       2 * count(*) FILTER (spoofed = 1 AND probability >= 0.5)
       / greatest(positives + count(*) FILTER (probability >= 0.5), 1) AS f1,
       avg(-ln(greatest(if(spoofed = 1, probability, 1 - probability), 1e-15))) AS log_loss
FROM (SELECT DISTINCT * FROM score_archive)
WHERE fold IS NOT NULL AND isfinite(probability) AND spoofed IN (0, 1)
GROUP BY fold
