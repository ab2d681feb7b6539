-- Parking time statistics per supplier and hotel.
SELECT supplier, hotel, count(*) AS n, count(DISTINCT token) AS n_tokens,
       count(*) FILTER (WHERE parking_time < 0) AS n_early, avg(parking_time) AS avg_parking_time,
       min(parking_time) AS min_parking_time, max(parking_time) AS max_parking_time
FROM ({{parking_matches}}) m GROUP BY supplier, hotel
