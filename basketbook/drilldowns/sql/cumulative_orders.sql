SELECT DISTINCT date, count(*) OVER (ORDER BY date NULLS LAST) AS total_orders FROM order_header
