-- Updating a stored merge with later rows ends where a full merge does.
SELECT owner, "start", "end", n_ranges FROM ({{owner_islands}}) m
