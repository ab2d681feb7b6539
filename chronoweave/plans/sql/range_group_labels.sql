-- Each valid interval with the bounds of its owner's merged range.
WITH a AS (
  SELECT *, max("end") OVER (PARTITION BY owner ORDER BY "start", "end", range_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ({{valid_ranges}}) v),
b AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR "start" > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY owner ORDER BY "start", "end", range_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM a)
SELECT range_id, owner, min("start") OVER (PARTITION BY owner, g) AS group_start,
       max("end") OVER (PARTITION BY owner, g) AS group_end
FROM b
