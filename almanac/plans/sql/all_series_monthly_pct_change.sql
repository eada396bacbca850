-- Month-end values and monthly percentage change of every series, whole history.
-- Tables are views named after the input tables.
WITH joined AS (
    SELECT o.date, i.indicator_symbol, i.indicator_name, i.indicator_unit, o.value
    FROM observations o
    JOIN indicators i ON o.indicator_id = i.indicator_id
    
),
periods AS (
    SELECT indicator_symbol, indicator_name, indicator_unit,
           CAST(date_trunc('month', date) AS DATE) AS p,
           arg_max(value, date) AS value
    FROM joined
    GROUP BY indicator_symbol, indicator_name, indicator_unit, p
),
bounds AS (
    SELECT indicator_symbol, indicator_name, indicator_unit, min(p) AS lo, max(p) AS hi
    FROM periods
    GROUP BY indicator_symbol, indicator_name, indicator_unit
),
grid AS (
    SELECT b.indicator_symbol, b.indicator_name, b.indicator_unit, CAST(g.p AS DATE) AS p
    FROM bounds b,
         LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS p) g
),
rows AS (
    SELECT CAST(g.p + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS date,
           g.indicator_symbol, g.indicator_name, g.indicator_unit, pr.value
    FROM grid g
    LEFT JOIN periods pr
      ON pr.indicator_symbol = g.indicator_symbol AND pr.indicator_name = g.indicator_name
     AND pr.indicator_unit = g.indicator_unit AND pr.p = g.p
)
SELECT date, indicator_symbol, indicator_name, indicator_unit, value,
       CASE WHEN lag(value) OVER w = 0 THEN NULL
            ELSE (CAST(value AS DOUBLE) / CAST(lag(value) OVER w AS DOUBLE) - 1) * 100 END AS pct_change_value
FROM rows
WINDOW w AS (PARTITION BY indicator_name ORDER BY date, indicator_symbol);
