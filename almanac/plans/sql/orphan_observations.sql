-- Observations whose id is null or has no dimension row.
SELECT o.date, o.indicator_id, o.value
FROM observations o
WHERE o.indicator_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM indicators i WHERE i.indicator_id = o.indicator_id);
