SELECT date, user_id, order_id, action, revenue, is_paid,
       coalesce(date = first_date, false) AS is_new
FROM ledger LEFT JOIN first_seen USING (user_id)
