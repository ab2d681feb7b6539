SELECT topic, "partition", "offset", side,
       j->>'$.process' AS process, j->>'$.supplier' AS supplier,
       CASE WHEN side = 'out' THEN j->>'$.channel' END AS channel,
       j->>'$.hotel' AS hotel, j->>'$.token' AS token,
       CASE WHEN json_type(j, '$.' || side || '_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN make_timestamp(CAST(round(CAST(j->>('$.' || side || '_time') AS DOUBLE) * 1e6) AS BIGINT)) END AS event_time,
       CASE WHEN json_type(j, '$.check_in') = 'VARCHAR' AND regexp_full_match(j->>'$.check_in', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(j->>'$.check_in' AS DATE) END AS check_in
FROM (
  SELECT topic, "partition", "offset", 'in' AS side, try(decode(value)) AS t FROM parking_ins
  UNION ALL
  SELECT topic, "partition", "offset", 'out' AS side, try(decode(value)) AS t FROM parking_outs) r,
  LATERAL (SELECT CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS j) x
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
