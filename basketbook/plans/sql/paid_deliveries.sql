SELECT courier_id, order_id, date FROM delivery
