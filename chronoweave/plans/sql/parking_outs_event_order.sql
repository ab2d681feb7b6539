-- Out events numbered in out_time order.
SELECT row_number() OVER (ORDER BY event_time, "partition", "offset") AS position,
       "partition", "offset", token, event_time AS out_time
FROM ({{parking_events}}) e WHERE side = 'out' AND event_time IS NOT NULL
