-- Latest stored date and its value per series with a dimension row.
SELECT o.indicator_id, i.indicator_name, max(o.date) AS last_date, arg_max(o.value, o.date) AS last_value
FROM observations o
JOIN indicators i ON o.indicator_id = i.indicator_id
GROUP BY o.indicator_id, i.indicator_name;
