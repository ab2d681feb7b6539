SELECT owner, g, min("start") AS "start", max("end") AS "end", count(*) AS n_ranges
FROM (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR "start" > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY owner ORDER BY "start", "end", range_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM (
    SELECT *, max("end") OVER (PARTITION BY owner ORDER BY "start", "end", range_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM ({{valid_ranges}}) v) a) b
GROUP BY owner, g
