SELECT * FROM new_payer_day
