SELECT units, count(*) AS orders FROM order_header GROUP BY units
