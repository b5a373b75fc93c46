SELECT courier_id, date, deliveries FROM courier_day
