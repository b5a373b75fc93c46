SELECT weekday_number, ratio(units, orders) AS units_per_order
FROM (
    SELECT isodow(date) AS weekday_number, sum(units) AS units, count(*) AS orders
    FROM order_header
    WHERE date IS NOT NULL
    GROUP BY 1
)
