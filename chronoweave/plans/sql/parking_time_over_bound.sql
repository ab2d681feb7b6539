-- Per supplier and channel: matched out events and those whose parking time
-- exceeds 15 000 ms.
SELECT supplier, channel, count(*) AS n,
       count(*) FILTER (WHERE parking_time > 15000) AS n_over,
       count(*) FILTER (WHERE parking_time > 15000) / count(*) AS over_share,
       CAST(15000 AS BIGINT) AS bound_ms
FROM ({{parking_matches}}) m
GROUP BY supplier, channel
