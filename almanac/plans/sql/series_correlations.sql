-- Pearson correlation of the quarterly changes of every pair of stored series, over their common quarters.
WITH closes AS (
    SELECT indicator_id, date_trunc('quarter', date) AS quarter, arg_max(value, date) AS value
    FROM observations
    WHERE indicator_id IN (SELECT indicator_id FROM indicators)
    GROUP BY indicator_id, date_trunc('quarter', date)
),
changes AS (
    SELECT c.indicator_id, c.quarter, (CAST(c.value AS DOUBLE) / CAST(p.value AS DOUBLE) - 1) * 100 AS change
    FROM closes c
    JOIN closes p ON p.indicator_id = c.indicator_id AND p.quarter = c.quarter - INTERVAL 3 MONTH
    WHERE p.value <> 0
)
SELECT a.indicator_id AS indicator_id_a, b.indicator_id AS indicator_id_b, count(*) AS quarters,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a
JOIN changes b ON a.quarter = b.quarter AND a.indicator_id < b.indicator_id
GROUP BY a.indicator_id, b.indicator_id
HAVING count(*) >= 2;
