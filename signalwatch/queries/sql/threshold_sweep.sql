SELECT step, threshold,
       count(*) FILTER (spoofed = 1 AND confidence >= threshold) AS tp,
       count(*) FILTER (spoofed = 0 AND confidence >= threshold) AS fp,
       count(*) FILTER (spoofed = 1 AND confidence < threshold) AS fn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM {threshold_trials}
GROUP BY step, threshold
