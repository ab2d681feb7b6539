-- Result records whose parking time is not out minus in.
SELECT line_no, token, parking_time, expected_ms, parking_time - expected_ms AS diff_ms
FROM (
  SELECT *, CAST(round((epoch_us(out_time) - epoch_us(in_time)) / 1000.0) AS BIGINT) AS expected_ms
  FROM ({{parking_results}}) r
  WHERE in_time IS NOT NULL AND out_time IS NOT NULL AND parking_time IS NOT NULL) x
WHERE parking_time <> expected_ms
