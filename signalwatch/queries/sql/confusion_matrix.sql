SELECT (SELECT threshold FROM {best_threshold}) AS threshold,
       count(*) FILTER (spoofed = 0 AND NOT flagged) AS tn,
       count(*) FILTER (spoofed = 0 AND flagged) AS fp,
       count(*) FILTER (spoofed = 1 AND NOT flagged) AS fn,
       count(*) FILTER (spoofed = 1 AND flagged) AS tp,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (f1 * (tp + fn) + 2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp))
       / greatest(tn + fp + fn + tp, 1) AS weighted_f1
FROM {flagged_epochs}
