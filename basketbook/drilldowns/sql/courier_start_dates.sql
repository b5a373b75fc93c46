SELECT courier_id, min(time)::DATE AS first_date FROM courier_actions GROUP BY courier_id
