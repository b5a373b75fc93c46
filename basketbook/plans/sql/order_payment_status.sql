SELECT *, action_rows = 1 AS is_paid, action_rows > 0 AND cancel_rows = 0 AS is_uncancelled,
       is_paid <> is_uncancelled AS rules_disagree
FROM (
    SELECT order_id, count(placed.order_id) > 0 AS in_orders, count(done.order_id) AS action_rows,
           count(*) FILTER (action = 'cancel_order') AS cancel_rows
    FROM grocery_orders AS placed FULL JOIN user_actions AS done USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY 1
)
