SELECT *, ratio(costs, paid_orders) AS cost_per_order FROM cost_day
