-- Gaps and islands over all valid intervals, owner ignored.
WITH a AS (
  SELECT *, max("end") OVER (ORDER BY "start", "end", range_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ({{valid_ranges}}) v),
b AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR "start" > prev_end THEN 1 ELSE 0 END)
              OVER (ORDER BY "start", "end", range_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM a)
SELECT min("start") AS "start", max("end") AS "end", count(*) AS n_ranges FROM b GROUP BY g
