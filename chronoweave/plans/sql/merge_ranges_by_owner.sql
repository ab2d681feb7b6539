-- Gaps and islands per owner over valid closed intervals.
SELECT owner, "start", "end", n_ranges FROM ({{owner_islands}}) m
