SELECT kind, id_value, count(*) AS n_rows, count(DISTINCT receiver_id) AS n_receivers
FROM (UNPIVOT (SELECT receiver_id, prn, channel FROM {typed_rows} WHERE NOT is_startup)
      ON prn, channel INTO NAME kind VALUE id_value)
GROUP BY kind, id_value
