WITH trials AS (
    SELECT *, alpha_percent / 100 * probability + (1 - alpha_percent / 100) * scaled_error >= threshold AS flagged
    FROM (SELECT spoofed, probability, scaled_error, threshold, unnest(range(0, 101, 5))::INT AS alpha_percent
          FROM {threshold_trials})
), sweep AS (
    SELECT alpha_percent, threshold,
           2 * count(*) FILTER (spoofed = 1 AND flagged) / greatest(sum(spoofed + flagged::INT), 1) AS f1
    FROM trials GROUP BY alpha_percent, threshold
)
SELECT alpha_percent,
       coalesce(first(threshold ORDER BY f1 DESC, threshold) FILTER (f1 > 0), 0.5) AS threshold,
       max(f1) AS f1, row_number() OVER (ORDER BY max(f1) DESC, alpha_percent) = 1 AS is_best
FROM sweep
GROUP BY alpha_percent
