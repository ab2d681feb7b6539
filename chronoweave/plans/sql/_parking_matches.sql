SELECT o."partition" AS out_partition, o."offset" AS out_offset, o.token, i.hotel, i.supplier, o.channel,
       i.event_time AS in_time, o.event_time AS out_time,
       CAST(round((epoch_us(o.event_time) - epoch_us(i.event_time)) / 1000.0) AS BIGINT) AS parking_time,
       CAST(i.check_in - CAST(i.event_time AS DATE) AS INTEGER) AS advance_day
FROM (SELECT * FROM ({{parking_events}}) e WHERE side = 'out' AND token IS NOT NULL AND event_time IS NOT NULL) o
JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY event_time, "partition", "offset") AS rn
    FROM ({{parking_events}}) e WHERE side = 'in' AND token IS NOT NULL AND event_time IS NOT NULL) q
  WHERE rn = 1) i ON i.token = o.token
