SELECT rpad(dayname(date), 9, ' ') AS weekday, count(DISTINCT date) AS trading_days,
       count(*) AS orders
FROM order_header
WHERE date IS NOT NULL
GROUP BY ALL
