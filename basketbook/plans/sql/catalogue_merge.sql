SELECT product_id, name, price, change_id AS last_change_id
FROM product_state
QUALIFY changed_at = max(changed_at) OVER (PARTITION BY product_id) AND is_present
