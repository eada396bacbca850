-- Legend and two-decimal value labels for the daily absolute view.
-- Tables are views named after the input tables.
WITH joined AS (
    SELECT o.date, i.indicator_symbol, i.indicator_name, i.indicator_unit, o.value
    FROM observations o
    JOIN indicators i ON o.indicator_id = i.indicator_id
    WHERE o.date BETWEEN DATE '2010-01-01' AND DATE '2026-12-31'
)
SELECT date, indicator_symbol, indicator_name,
       indicator_name || ' (' || indicator_unit || ')' AS series_label,
       CAST(round(value, 2) AS DECIMAL(18, 2))::VARCHAR || ' ' || indicator_unit AS value_text
FROM joined;
