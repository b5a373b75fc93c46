SELECT date, paid_orders, fixed_cost, assembly_cost, fixed_cost + assembly_cost AS operating_cost
FROM cost_day
WHERE paid_orders > 0
