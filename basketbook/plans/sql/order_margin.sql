SELECT order_id, date, revenue, tax, assembly_cost, delivery_pay, bonus_share, margin
FROM sale_margin
