SELECT line_no, received_at,
       CASE WHEN json_type(j, '$.root_id') = 'VARCHAR' THEN j->>'$.root_id' END AS root_id,
       CASE WHEN json_type(j, '$.span_id') = 'VARCHAR' THEN j->>'$.span_id' END AS span_id,
       CASE WHEN json_type(j, '$.start') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(j->>'$.start' AS DOUBLE) END AS "start",
       CASE WHEN json_type(j, '$.end') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(j->>'$.end' AS DOUBLE) END AS "end"
FROM (SELECT line_no, received_at,
             CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
      FROM span_lines)
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
