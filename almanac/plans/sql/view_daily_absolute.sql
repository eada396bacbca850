-- Chart view from 2010 through 2026, daily, absolute values.
-- Tables are views named after the input tables.
WITH joined AS (
    SELECT o.date, i.indicator_symbol, i.indicator_name, i.indicator_unit, o.value
    FROM observations o
    JOIN indicators i ON o.indicator_id = i.indicator_id
    WHERE o.date BETWEEN DATE '2010-01-01' AND DATE '2026-12-31'
),
rows AS (
    SELECT date, indicator_symbol, indicator_name, indicator_unit, value FROM joined
)
SELECT date, indicator_symbol, indicator_name, indicator_unit, value, indicator_unit AS display_unit
FROM rows;
