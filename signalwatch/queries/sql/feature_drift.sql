SELECT feature, train_mean, train_std, field_mean, field_std,
       (field_mean - train_mean) / if(train_std < 1e-9, 1, train_std) AS mean_shift,
       field_std / if(train_std < 1e-9, 1, train_std) AS std_ratio
FROM (SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_std
      FROM {feature_values:train_log} GROUP BY feature)
FULL JOIN (SELECT feature, avg(value) AS field_mean, stddev_pop(value) AS field_std
           FROM {feature_values:field_log} GROUP BY feature) USING (feature)
