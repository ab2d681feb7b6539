-- Gaps between consecutive merged busy ranges of each trace.
WITH v AS ({{valid_spans}}),
a AS (
  SELECT *, max("end") OVER (PARTITION BY root_id ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v),
b AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR "start" > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY root_id ORDER BY "start", "end"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM a),
m AS (SELECT root_id, min("start") AS "start", max("end") AS "end" FROM b GROUP BY root_id, g),
l AS (SELECT root_id, "end" AS gap_start,
             lead("start") OVER (PARTITION BY root_id ORDER BY "start") AS gap_end FROM m)
SELECT root_id, gap_start, gap_end, gap_end - gap_start AS gap_length FROM l WHERE gap_end IS NOT NULL
