-- Covered length per owner as the total length of its merged ranges.
WITH m AS ({{owner_islands}}),
c AS (SELECT owner, sum("end" - "start") AS covered_length FROM m GROUP BY owner),
n AS (
  SELECT owner,
         count(*) FILTER (WHERE "start" IS NOT NULL AND "end" IS NOT NULL AND "end" >= "start") AS n_ranges,
         count(*) FILTER (WHERE NOT ("start" IS NOT NULL AND "end" IS NOT NULL AND "end" >= "start")) AS n_invalid
  FROM time_ranges GROUP BY owner)
SELECT c.owner, CAST(c.covered_length AS DOUBLE) AS covered_length, n.n_ranges, n.n_invalid
FROM c JOIN n USING (owner)
