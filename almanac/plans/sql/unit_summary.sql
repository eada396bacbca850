-- Distinct units of the daily absolute view, mixed-unit flag and axis label.
-- Tables are views named after the input tables.
WITH joined AS (
    SELECT o.date, i.indicator_symbol, i.indicator_name, i.indicator_unit, o.value
    FROM observations o
    JOIN indicators i ON o.indicator_id = i.indicator_id
    WHERE o.date BETWEEN DATE '2010-01-01' AND DATE '2026-12-31'
),
units AS (SELECT DISTINCT indicator_unit FROM joined)
SELECT count(*) AS unit_count, count(*) > 1 AS mixed_units,
       CASE WHEN count(*) = 1 THEN min(indicator_unit) ELSE 'Value' END AS axis_label
FROM units;
