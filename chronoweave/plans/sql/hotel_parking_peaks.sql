-- Per hotel and hour, the most cars parked at one instant and the earliest
-- instant that reaches it.  A stay runs from a token's first in event to its
-- last out event at or after it, and is cut into closed pieces at hour
-- boundaries; the count at an instant is the pieces that contain it.
WITH s AS (
  SELECT token, hotel, epoch_us(in_time) AS s_us, max(epoch_us(out_time)) AS e_us
  FROM ({{parking_matches}}) m
  WHERE out_time >= in_time
  GROUP BY token, hotel, in_time),
c AS (
  SELECT hotel, s_us, e_us,
         unnest(range(CAST(floor(s_us / 3600000000.0) AS BIGINT),
                      CAST(floor(e_us / 3600000000.0) AS BIGINT) + 1)) AS h
  FROM s),
p AS (
  SELECT hotel, make_timestamp(h * 3600000000) AS hour,
         greatest(s_us, h * 3600000000) AS ps, least(e_us, (h + 1) * 3600000000 - 1) AS pe
  FROM c),
pts AS (SELECT hotel, hour, ps AS t FROM p UNION SELECT hotel, hour, pe FROM p),
d AS (
  SELECT pts.hotel, pts.hour, pts.t, count(*) AS open_count
  FROM pts JOIN p ON p.hotel IS NOT DISTINCT FROM pts.hotel AND p.hour = pts.hour
                 AND p.ps <= pts.t AND pts.t <= p.pe
  GROUP BY pts.hotel, pts.hour, pts.t),
m AS (SELECT hotel, hour, max(open_count) AS peak FROM d GROUP BY hotel, hour),
n AS (SELECT hotel, hour, count(*) AS n_stays FROM p GROUP BY hotel, hour)
SELECT m.hotel, m.hour, m.peak, make_timestamp(min(d.t)) AS peak_at, n.n_stays
FROM m
JOIN d ON d.hotel IS NOT DISTINCT FROM m.hotel AND d.hour = m.hour AND d.open_count = m.peak
JOIN n ON n.hotel IS NOT DISTINCT FROM m.hotel AND n.hour = m.hour
GROUP BY m.hotel, m.hour, m.peak, n.n_stays
