WITH lines AS {typed_rows}, epochs AS {raw_epochs}
SELECT label AS spoofed,
       (SELECT count(*) FROM lines WHERE lines.spoofed = label) AS n_rows,
       n_epochs,
       coalesce(n_epochs / nullif(sum(n_epochs) OVER (), 0), 0) AS epoch_share
FROM (SELECT label, count(time) AS n_epochs
      FROM (VALUES (0), (1)) labels(label) LEFT JOIN epochs ON spoofed = label
      GROUP BY label)
