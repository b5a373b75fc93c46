SELECT order_id, epoch(delivered_at - creation_time) / 60 AS minutes,
       creation_time < '2022-10-01'
FROM grocery_orders JOIN first_delivery USING (order_id)
WHERE minutes BETWEEN 0 AND 180
