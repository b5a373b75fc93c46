SELECT courier_id, order_id, action, time, loaded_at FROM courier_actions
