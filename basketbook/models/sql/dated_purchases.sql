SELECT user_id, product_id, date < '2022-10-01' FROM paid_unit
WHERE user_id IS NOT NULL AND date IS NOT NULL
