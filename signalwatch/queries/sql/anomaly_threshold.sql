WITH epochs AS (SELECT DISTINCT * FROM score_archive WHERE isfinite(recon_error)),
     level AS (SELECT quantile_cont(recon_error, 0.97) FROM epochs WHERE spoofed = 0)
SELECT (FROM level) AS lstm_thresh,
       count(*) FILTER (spoofed = 0) AS genuine_epochs,
       count(*) FILTER (spoofed = 1) AS spoofed_epochs,
       count(*) FILTER (spoofed = 0 AND recon_error > (FROM level)) AS genuine_above,
       count(*) FILTER (spoofed = 1 AND recon_error > (FROM level)) AS spoofed_above
FROM epochs
