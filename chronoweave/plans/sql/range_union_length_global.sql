-- Total covered length from the global merge.
WITH a AS (
  SELECT *, max("end") OVER (ORDER BY "start", "end", range_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ({{valid_ranges}}) v),
b AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR "start" > prev_end THEN 1 ELSE 0 END)
              OVER (ORDER BY "start", "end", range_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM a),
m AS (SELECT min("start") AS s, max("end") AS e, count(*) AS n FROM b GROUP BY g)
SELECT CAST(sum(e - s) AS DOUBLE) AS covered_length, CAST(sum(n) AS BIGINT) AS n_ranges,
       count(*) AS n_merged, min(s) AS first_start, max(e) AS last_end
FROM m
