SELECT line_no,
       j->>'$.level' AS level,
       CASE WHEN regexp_full_match(j->>'$.time', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
            THEN CAST(j->>'$.time' AS TIMESTAMP) END AS "time",
       j->>'$.msg' AS msg, j->>'$.token' AS token,
       CASE WHEN regexp_full_match(j->>'$."in.time"', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
            THEN CAST(j->>'$."in.time"' AS TIMESTAMP) END AS in_time,
       CASE WHEN regexp_full_match(j->>'$."out.time"', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
            THEN CAST(j->>'$."out.time"' AS TIMESTAMP) END AS out_time,
       j->>'$.hotel' AS hotel, j->>'$.supplier' AS supplier, j->>'$.channel' AS channel,
       CASE WHEN json_type(j, '$."advance.day"') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j->>'$."advance.day"' AS INTEGER) END AS advance_day,
       CASE WHEN regexp_full_match(j->>'$."check.in"', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(j->>'$."check.in"' AS DATE) END AS check_in,
       CASE WHEN json_type(j, '$."parking.time"') IN ('BIGINT', 'UBIGINT')
            THEN CAST(j->>'$."parking.time"' AS BIGINT) END AS parking_time
FROM (SELECT line_no, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM parking_results) r
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
