-- Months strictly inside each series' history with no observation, labelled by their last day.
WITH months AS (
    SELECT DISTINCT indicator_id, CAST(date_trunc('month', date) AS DATE) AS m FROM observations
),
bounds AS (SELECT indicator_id, min(m) AS lo, max(m) AS hi FROM months GROUP BY indicator_id),
grid AS (
    SELECT b.indicator_id, CAST(g.m AS DATE) AS m
    FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS m) g
)
SELECT g.indicator_id, last_day(g.m) AS date
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM months x WHERE x.indicator_id = g.indicator_id AND x.m = g.m);
