-- Length and usability of every interval.
SELECT range_id, owner, "start", "end", "end" - "start" AS duration,
       CASE WHEN "start" IS NULL THEN 'no_start' WHEN "end" IS NULL THEN 'open'
            WHEN "end" - "start" < 0 THEN 'reversed' ELSE 'ok' END AS status
FROM time_ranges
