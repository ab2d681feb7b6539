-- Peak number of an owner's valid intervals open at one instant, from the
-- counts at each endpoint, and the earliest instant that reaches it.
WITH v AS ({{valid_ranges}}),
pts AS (SELECT owner, "start" AS t FROM v UNION SELECT owner, "end" FROM v),
d AS (
  SELECT p.owner, p.t, count(*) AS open_count
  FROM pts p JOIN v ON v.owner = p.owner AND v."start" <= p.t AND p.t <= v."end"
  GROUP BY p.owner, p.t),
m AS (SELECT owner, max(open_count) AS peak FROM d GROUP BY owner),
n AS (SELECT owner, count(*) AS n_ranges FROM v GROUP BY owner)
SELECT m.owner, m.peak, min(d.t) AS peak_at, n.n_ranges
FROM m JOIN d ON d.owner = m.owner AND d.open_count = m.peak JOIN n ON n.owner = m.owner
GROUP BY m.owner, m.peak, n.n_ranges
