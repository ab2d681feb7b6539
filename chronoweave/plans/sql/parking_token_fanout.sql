-- Per token's first in event: the number of matched out events and the
-- spread of their out times and parking times.
SELECT token, hotel, supplier, in_time, count(*) AS n_outs,
       min(out_time) AS first_out, max(out_time) AS last_out,
       min(parking_time) AS min_parking_time, max(parking_time) AS max_parking_time,
       avg(parking_time) AS avg_parking_time
FROM ({{parking_matches}}) m
GROUP BY token, hotel, supplier, in_time
