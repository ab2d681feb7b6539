-- Gaps and islands: a span opens a new range when it starts after every
-- earlier span of its trace has ended.
WITH v AS ({{valid_spans}}),
a AS (
  SELECT *, max("end") OVER (PARTITION BY root_id ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v),
b AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR "start" > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY root_id ORDER BY "start", "end"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM a)
SELECT root_id, min("start") AS "start", max("end") AS "end", count(*) AS n_spans
FROM b GROUP BY root_id, g
