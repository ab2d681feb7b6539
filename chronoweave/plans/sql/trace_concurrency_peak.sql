-- Peak number of open spans per trace, from the counts at each endpoint.
WITH v AS ({{valid_spans}}),
pts AS (SELECT root_id, "start" AS t FROM v UNION SELECT root_id, "end" FROM v),
d AS (
  SELECT p.root_id, p.t, count(*) AS open_count
  FROM pts p JOIN v ON v.root_id = p.root_id AND v."start" <= p.t AND p.t <= v."end"
  GROUP BY p.root_id, p.t),
m AS (SELECT root_id, max(open_count) AS peak FROM d GROUP BY root_id),
n AS (SELECT root_id, count(*) AS n_spans FROM v GROUP BY root_id)
SELECT m.root_id, m.peak, min(d.t) AS peak_at, n.n_spans
FROM m JOIN d ON d.root_id = m.root_id AND d.open_count = m.peak JOIN n ON n.root_id = m.root_id
GROUP BY m.root_id, m.peak, n.n_spans
