-- Counts of open intervals at every endpoint, by direct counting.
WITH v AS ({{valid_ranges}}),
pts AS (SELECT "start" AS t FROM v UNION SELECT "end" FROM v),
s AS (SELECT "start" AS t, count(*) AS n FROM v GROUP BY 1),
e AS (SELECT "end" AS t, count(*) AS n FROM v GROUP BY 1),
c AS (
  SELECT p.t,
         sum(coalesce(s.n, 0)) OVER (ORDER BY p.t) AS cum_s,
         sum(coalesce(e.n, 0)) OVER (ORDER BY p.t) AS cum_e,
         coalesce(e.n, 0) AS ne
  FROM pts p LEFT JOIN s ON s.t = p.t LEFT JOIN e ON e.t = p.t)
SELECT t, CAST(cum_s - (cum_e - ne) AS BIGINT) AS open_count, CAST(cum_s - cum_e AS BIGINT) AS after_count FROM c
