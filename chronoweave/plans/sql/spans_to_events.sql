-- Each span split into its start and end events.
SELECT root_id, span_id, 'start' AS kind, "start" AS time FROM ({{spans}}) s WHERE "start" IS NOT NULL
UNION ALL
SELECT root_id, span_id, 'end' AS kind, "end" AS time FROM ({{spans}}) s WHERE "end" IS NOT NULL
