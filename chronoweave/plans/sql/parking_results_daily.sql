-- Daily parking result statistics per supplier and channel.
SELECT CAST(in_time AS DATE) AS day, supplier, channel, count(*) AS n,
       count(*) FILTER (WHERE parking_time < 0) AS n_early, avg(parking_time) AS avg_parking_time,
       min(parking_time) AS min_parking_time, max(parking_time) AS max_parking_time
FROM ({{parking_results}}) r
WHERE in_time IS NOT NULL AND parking_time IS NOT NULL
GROUP BY 1, 2, 3
