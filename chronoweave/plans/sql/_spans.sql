SELECT root_id, span_id, min("start") AS "start", max("end") AS "end", count(*) AS n_lines
FROM ({{span_events}}) ev
WHERE root_id IS NOT NULL AND span_id IS NOT NULL
GROUP BY root_id, span_id
