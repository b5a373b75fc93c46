WITH event AS (
    SELECT 'user' AS kind, user_id AS actor_id, order_id, action, time, loaded_at FROM user_actions
    UNION ALL
    SELECT 'courier', courier_id, order_id, action, time, loaded_at FROM courier_actions
),
marked AS (
    SELECT kind, action, time < creation_time AS is_early, placed.order_id IS NULL AS is_orphan,
           actor_id IS NULL OR event.order_id IS NULL OR action IS NULL OR time IS NULL
               AS is_incomplete,
           row_number() OVER (PARTITION BY kind, actor_id, event.order_id, action, time) > 1
               AS is_repeat
    FROM event LEFT JOIN grocery_orders AS placed ON placed.order_id = event.order_id
),
by_user AS (SELECT * FROM marked WHERE kind = 'user'),
by_courier AS (SELECT * FROM marked WHERE kind = 'courier')
SELECT 'order_without_action' AS check_name, count(*) AS checked,
       count(*) - count(acted.order_id) AS failed
FROM grocery_orders LEFT JOIN (SELECT DISTINCT order_id FROM user_actions) AS acted USING (order_id)
UNION ALL SELECT 'empty_basket', count(*), count(*) FILTER (units = 0) FROM order_header
UNION ALL SELECT 'unknown_product', count(*), count(*) FILTER (NOT is_listed) FROM unit
UNION ALL SELECT 'bad_price', count(*), count(*) FILTER (coalesce(price, 0) <= 0) FROM products
UNION ALL SELECT 'user_action_orphan', count(*), count(*) FILTER (is_orphan) FROM by_user
UNION ALL SELECT 'user_action_incomplete', count(*), count(*) FILTER (is_incomplete) FROM by_user
UNION ALL SELECT 'user_action_repeated', count(*), count(*) FILTER (is_repeat) FROM by_user
UNION ALL SELECT 'courier_action_orphan', count(*), count(*) FILTER (is_orphan) FROM by_courier
UNION ALL SELECT 'courier_action_repeated', count(*), count(*) FILTER (is_repeat) FROM by_courier
UNION ALL
SELECT 'courier_action_incomplete', count(*), count(*) FILTER (is_incomplete) FROM by_courier
UNION ALL
SELECT 'delivery_before_creation', count(*), count(*) FILTER (is_early)
FROM by_courier
WHERE action = 'deliver_order'
