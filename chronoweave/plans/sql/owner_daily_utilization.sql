-- Merged ranges cut at day boundaries.
WITH m AS ({{owner_islands}}),
d AS (
  SELECT owner, "start", "end", unnest(range(CAST(floor("start" / 86400) AS BIGINT),
                                             CAST(floor("end" / 86400) AS BIGINT) + 1)) AS day
  FROM m),
p AS (SELECT owner, day, least("end", (day + 1) * 86400.0) - greatest("start", day * 86400.0) AS len FROM d)
SELECT owner, CAST(day AS INTEGER) AS day, sum(len) AS covered_length, sum(len) / 86400.0 AS utilization
FROM p WHERE len > 0 GROUP BY owner, day
