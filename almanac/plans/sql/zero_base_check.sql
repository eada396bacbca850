-- Names whose first row (earliest date, ties by symbol) has value zero.
WITH ranked AS (
    SELECT i.indicator_name, o.date, i.indicator_symbol, o.value,
           row_number() OVER (PARTITION BY i.indicator_name ORDER BY o.date, i.indicator_symbol) AS rn
    FROM observations o
    JOIN indicators i ON o.indicator_id = i.indicator_id
)
SELECT indicator_name, date AS first_date, indicator_symbol
FROM ranked
WHERE rn = 1 AND value = 0;
