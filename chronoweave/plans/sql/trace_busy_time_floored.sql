-- Busy time with time below zero not measured; every trace keeps a row.
WITH v AS (
  SELECT root_id, greatest("start", 0) AS "start", greatest("end", 0) AS "end"
  FROM ({{valid_spans}}) x),
a AS (
  SELECT *, max("end") OVER (PARTITION BY root_id ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v)
SELECT root_id,
       CAST(sum(CASE WHEN prev_end IS NULL THEN "end" - "start"
                     ELSE greatest(0, "end" - greatest("start", prev_end)) END) AS DOUBLE) AS busy_time
FROM a GROUP BY root_id
