SELECT run.*, if(paid.order_id IS NULL, NULL, delivery_number) AS paid_number
FROM (
    SELECT courier_id, time::DATE AS date, order_id, time,
           row_number() OVER (PARTITION BY courier_id, time::DATE ORDER BY time, order_id)
               AS delivery_number
    FROM courier_actions
    WHERE action = 'deliver_order' AND time IS NOT NULL
) AS run
LEFT JOIN paid ON paid.order_id = run.order_id
