-- Pairs of one owner's valid intervals whose closed intervals meet.
WITH v AS ({{valid_ranges}})
SELECT a.owner, a.range_id AS left_id, b.range_id AS right_id,
       least(a."end", b."end") - greatest(a."start", b."start") AS overlap_length
FROM v a JOIN v b ON a.owner = b.owner AND a.range_id < b.range_id
 AND a."start" <= b."end" AND b."start" <= a."end"
