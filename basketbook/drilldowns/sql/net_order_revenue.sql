SELECT order_id, revenue - tax AS net_revenue, revenue - tax - assembly_cost AS after_assembly
FROM sale_margin
