-- Spans that cannot be measured and why.
SELECT root_id, span_id, "start", "end",
       CASE WHEN "start" IS NULL AND "end" IS NULL THEN 'no_times'
            WHEN "start" IS NULL THEN 'no_start'
            WHEN "end" IS NULL THEN 'no_end'
            ELSE 'reversed' END AS reason
FROM ({{spans}}) s
WHERE "start" IS NULL OR "end" IS NULL OR "end" < "start"
