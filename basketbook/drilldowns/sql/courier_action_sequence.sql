SELECT courier_id, order_id, action, time, row_number() OVER history AS action_number,
       date_sub('second', lag(time) OVER history, time) AS seconds_since_previous
FROM courier_actions
WINDOW history AS (PARTITION BY courier_id ORDER BY time, order_id, action)
