SELECT feature,
       avg(value) FILTER (spoofed = 0) AS genuine_mean,
       stddev_samp(value) FILTER (spoofed = 0) AS genuine_std,
       avg(value) FILTER (spoofed = 1) AS spoofed_mean,
       stddev_samp(value) FILTER (spoofed = 1) AS spoofed_std,
       CASE WHEN sqrt((genuine_std ** 2 + spoofed_std ** 2) / 2) >= 1e-9
            THEN (spoofed_mean - genuine_mean) / sqrt((genuine_std ** 2 + spoofed_std ** 2) / 2)
       END AS effect_size
FROM {feature_values}
GROUP BY feature
