-- Span, rows, months spanned and empty months per series id, orphans included.
SELECT indicator_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       date_diff('month', date_trunc('month', min(date)), date_trunc('month', max(date))) + 1 AS months,
       date_diff('month', date_trunc('month', min(date)), date_trunc('month', max(date))) + 1
         - count(DISTINCT date_trunc('month', date)) AS empty_months
FROM observations
GROUP BY indicator_id;
