SELECT date, paid_orders, assembly_cost FROM cost_day WHERE paid_orders > 0
