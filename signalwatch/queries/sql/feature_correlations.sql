WITH cells AS {feature_values}
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN least(stddev_pop(a.value), stddev_pop(b.value)) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (receiver_id, time)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
