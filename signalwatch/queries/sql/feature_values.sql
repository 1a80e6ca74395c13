-- One row per epoch and feature.
WITH epochs AS (SELECT * REPLACE (prn_count::DOUBLE AS prn_count) FROM {epochs})
SELECT receiver_id, time, split, spoofed, feature, value
FROM (UNPIVOT epochs ON COLUMNS('_(mean|std)_time$|^prn_count$') INTO NAME feature VALUE value)
UNION ALL
SELECT receiver_id, time, split, spoofed,
       stem || '_' || unnest(['mean', 'std', 'min', 'max']), unnest(figures)
FROM (UNPIVOT epochs
      ON COLUMNS(lambda c: NOT regexp_matches(c, 'time$|^(receiver_id|split|spoofed|prn_count)$'))
      INTO NAME stem VALUE figures)
