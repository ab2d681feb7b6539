-- Hull, busy time and idle time per trace.
WITH v AS ({{valid_spans}}),
a AS (
  SELECT *, max("end") OVER (PARTITION BY root_id ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v),
t AS (
  SELECT root_id, min("start") AS first_start, max("end") AS last_end, count(*) AS n_spans,
         sum(CASE WHEN prev_end IS NULL THEN "end" - "start"
                  ELSE greatest(0, "end" - greatest("start", prev_end)) END) AS busy_time
  FROM a GROUP BY root_id)
SELECT root_id, first_start, last_end, last_end - first_start AS extent, busy_time,
       greatest(0, last_end - first_start - busy_time) AS idle_time, n_spans
FROM t
