-- Per service: the busy time its own spans give each trace, summed over the
-- traces it serves, beside those traces' whole busy time.  A span's service
-- is the least service name its lines carry as a JSON string.
WITH ev AS (
  SELECT e.*, CASE WHEN json_type(j, '$.service') = 'VARCHAR' THEN j->>'$.service' END AS service
  FROM ({{span_events}}) e
  JOIN (SELECT line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM span_lines) l
    USING (line_no)),
s AS (
  SELECT root_id, span_id, min("start") AS "start", max("end") AS "end", min(service) AS service
  FROM ev WHERE root_id IS NOT NULL AND span_id IS NOT NULL
  GROUP BY root_id, span_id),
v AS (SELECT * FROM s WHERE "start" IS NOT NULL AND "end" IS NOT NULL AND "end" >= "start"),
sw AS (
  SELECT *, max("end") OVER (PARTITION BY root_id, service ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_svc,
            max("end") OVER (PARTITION BY root_id ORDER BY "start", "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_trace
  FROM v),
per_service AS (
  SELECT root_id, service,
         sum(CASE WHEN prev_svc IS NULL THEN "end" - "start"
                  ELSE greatest(0, "end" - greatest("start", prev_svc)) END) AS busy
  FROM sw GROUP BY root_id, service),
per_trace AS (
  SELECT root_id,
         sum(CASE WHEN prev_trace IS NULL THEN "end" - "start"
                  ELSE greatest(0, "end" - greatest("start", prev_trace)) END) AS trace_busy
  FROM sw GROUP BY root_id),
totals AS (
  SELECT service, count(*) AS n_traces, CAST(sum(busy) AS DOUBLE) AS busy_time,
         CAST(sum(trace_busy) AS DOUBLE) AS traces_busy_time
  FROM per_service JOIN per_trace USING (root_id) GROUP BY service),
n AS (SELECT service, count(*) AS n_spans FROM v GROUP BY service)
SELECT t.service, t.n_traces, n.n_spans, t.busy_time, t.traces_busy_time,
       CASE WHEN t.traces_busy_time > 0 THEN t.busy_time / t.traces_busy_time END AS share
FROM totals t JOIN n ON t.service IS NOT DISTINCT FROM n.service
