SELECT courier_id, date, deliveries FROM courier_day WHERE bonus > 0
