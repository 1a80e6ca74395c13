-- One row per value of a raw log.
SELECT *
FROM (SELECT COLUMNS(*)::VARCHAR FROM {log})
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
