SELECT date, count(*) AS orders FROM order_header GROUP BY date
