-- Each token's first in event shifted by -2, 0, 10 and 29 seconds.
WITH i AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY event_time, "partition", "offset") AS rn
    FROM ({{parking_events}}) e WHERE side = 'in' AND token IS NOT NULL AND event_time IS NOT NULL) q
  WHERE rn = 1),
o AS (SELECT * FROM (VALUES (0, -2), (1, 0), (2, 10), (3, 29)) t(position, offset_s))
SELECT token, CAST(position AS INTEGER) AS position, CAST(offset_s AS INTEGER) AS offset_s,
       event_time + to_seconds(offset_s) AS out_time, supplier, hotel, check_in
FROM i, o
