-- Lines received more than a minute after the time they report.
SELECT line_no, root_id, span_id, received_at, coalesce("start", "end") AS reported,
       epoch_us(received_at) / 1e6 - coalesce("start", "end") AS delay_s
FROM ({{span_events}}) ev
WHERE coalesce("start", "end") IS NOT NULL
  AND epoch_us(received_at) / 1e6 - coalesce("start", "end") > 60
