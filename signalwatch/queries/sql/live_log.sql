-- On a live feed, satellites are compared within one epoch only.
SELECT *, time AS scope FROM field_log
