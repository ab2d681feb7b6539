-- Gaps between consecutive merged ranges of each owner.
WITH m AS ({{owner_islands}}),
l AS (SELECT owner, "end" AS gap_start, lead("start") OVER (PARTITION BY owner ORDER BY "start") AS gap_end FROM m)
SELECT owner, gap_start, gap_end, gap_end - gap_start AS gap_length FROM l WHERE gap_end IS NOT NULL
