-- Month, quarter and year end of every distinct observation date.
SELECT DISTINCT date,
       last_day(date) AS month_end,
       CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
       make_date(year(date), 12, 31) AS year_end
FROM observations;
