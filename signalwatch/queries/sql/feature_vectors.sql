SELECT receiver_id, time,
       list_transform(feat_cols, lambda name: coalesce(computed[name], 0)::FLOAT) AS features
FROM (SELECT receiver_id, time, map_from_entries(list((feature, value))) AS computed,
             (SELECT feat_cols FROM saved_config) AS feat_cols
      FROM {feature_values} GROUP BY receiver_id, time)
