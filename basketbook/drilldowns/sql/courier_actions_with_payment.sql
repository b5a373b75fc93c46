SELECT courier_actions.*, paid.order_id IS NOT NULL AS is_paid
FROM courier_actions LEFT JOIN paid ON paid.order_id = courier_actions.order_id
