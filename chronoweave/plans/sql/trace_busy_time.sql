-- Busy time per trace: sweep each trace's valid spans in start order and
-- add the part of each span beyond the highest end seen before it.
WITH v AS ({{valid_spans}}),
a AS (
  SELECT *, max("end") OVER (PARTITION BY root_id ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v)
SELECT root_id,
       CAST(sum(CASE WHEN prev_end IS NULL THEN "end" - "start"
                     ELSE greatest(0, "end" - greatest("start", prev_end)) END) AS DOUBLE) AS busy_time
FROM a GROUP BY root_id
