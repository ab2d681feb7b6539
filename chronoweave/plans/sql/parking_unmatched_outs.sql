-- Tokens with out events and no in event.
SELECT token, count(*) AS n_outs, min(event_time) AS first_out, max(event_time) AS last_out
FROM ({{parking_events}}) e
WHERE side = 'out' AND token IS NOT NULL AND event_time IS NOT NULL
  AND token NOT IN (SELECT token FROM ({{parking_events}}) e2
                    WHERE side = 'in' AND token IS NOT NULL AND event_time IS NOT NULL)
GROUP BY token
