-- Chart view from 2010 through 2026, daily, percentage change from the previous row.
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
SELECT date, indicator_symbol, indicator_name, indicator_unit, value, '% Change' AS display_unit,
       CASE WHEN lag(value) OVER w = 0 THEN NULL
            ELSE (CAST(value AS DOUBLE) / CAST(lag(value) OVER w AS DOUBLE) - 1) * 100 END AS pct_change_value
FROM rows
WINDOW w AS (PARTITION BY indicator_name ORDER BY date, indicator_symbol);
