SELECT *, (least(greatest(recon_error, lo), hi) - lo) / (hi - lo + 1e-9) AS scaled_error,
       7e-1 * probability + (1 - 7e-1) * scaled_error AS confidence
FROM (SELECT *, quantile_cont(recon_error, 0.01) OVER () AS lo, quantile_cont(recon_error, 0.99) OVER () AS hi
      FROM (SELECT DISTINCT * FROM score_archive WHERE isfinite(probability) AND isfinite(recon_error)))
