SELECT order_id, revenue FROM basket
